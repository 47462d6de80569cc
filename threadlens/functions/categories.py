"""Keyword categories of communities (and of posts, with title and body in their place)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Category keywords in priority order; a keyword matches as a substring of the lower-cased text.
CATEGORY_KEYWORDS = [
    ("memes", ["meme", "funny", "humor", "circlejerk"]),
    ("discussions", ["discuss", "theory", "lore", "questions"]),
    ("art", ["art", "fanart", "creative", "drawings"]),
    ("news", ["news", "updates", "official", "leaks"]),
    ("media", ["clips", "videos", "screenshots", "photos"]),
]
FALLBACK_CATEGORY = "general"
CATEGORY_ORDER = [name for name, _ in CATEGORY_KEYWORDS] + [FALLBACK_CATEGORY]


def categorize(name: Column, description: Column, rules=CATEGORY_KEYWORDS, fallback: str = FALLBACK_CATEGORY) -> Column:
    """The first category (in priority order) with a keyword in either text, else ``fallback``.

    Both texts are lower-cased and a null text counts as empty. Both texts are tried before
    the next category, so a description hit on an earlier category beats a name hit on a later.
    """
    texts = [F.lower(F.coalesce(name, F.lit(""))), F.lower(F.coalesce(description, F.lit("")))]

    def hit(keywords) -> Column:
        return reduce(lambda a, b: a | b, [t.contains(k) for k in keywords for t in texts])

    chain = None
    for category, keywords in rules:
        chain = F.when(hit(keywords), F.lit(category)) if chain is None else chain.when(hit(keywords), F.lit(category))
    return chain.otherwise(F.lit(fallback))
