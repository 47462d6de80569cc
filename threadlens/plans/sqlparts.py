"""Shared fragments of the reference SQL (DuckDB dialect) that states what the jobs return.

Each job's module holds its own statement as a constant named for what it computes; these
fragments keep the common rules (version choice per id, the lexicon sentiment, keyword
categories) written once.
"""

from __future__ import annotations

from threadlens.functions.categories import CATEGORY_KEYWORDS, FALLBACK_CATEGORY
from threadlens.functions.sentiment import LEXICON


def sentiment_sql(text: str) -> str:
    """Six-label lexicon sentiment of a text expression."""
    weights = " ".join(f"WHEN '{w}' THEN {v}" for w, v in LEXICON.items())
    z = (f"coalesce(list_sum(list_transform(regexp_extract_all(substr({text}, 1, 512), '[A-Za-z]+'), "
         f"lambda t: CASE lower(t) {weights} ELSE 0 END)), 0)")
    return (f"CASE WHEN {text} IS NULL OR {text} = '' THEN 'neutral' ELSE CASE WHEN {z} >= 2 THEN 'très positif' "
            f"WHEN {z} = 1 THEN 'positif' WHEN {z} = 0 THEN 'neutre' WHEN {z} = -1 THEN 'négatif' "
            f"ELSE 'très négatif' END END")


def category_sql(name: str, description: str) -> str:
    """Keyword category of a (name, description) pair."""
    texts = [f"lower(coalesce({name}, ''))", f"lower(coalesce({description}, ''))"]
    whens = []
    for category, keywords in CATEGORY_KEYWORDS:
        hit = " OR ".join(f"contains({t}, '{k}')" for k in keywords for t in texts)
        whens.append(f"WHEN {hit} THEN '{category}'")
    return "CASE " + " ".join(whens) + f" ELSE '{FALLBACK_CATEGORY}' END"


#: One version per non-empty post id: greatest num_comments, then score, then least other columns.
CURRENT_POSTS = """current_posts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY num_comments DESC, score DESC,
      title ASC NULLS FIRST, url ASC NULLS FIRST, author ASC NULLS FIRST, created_utc ASC NULLS FIRST,
      selftext ASC NULLS FIRST, community ASC NULLS FIRST) AS _rn
    FROM raw_posts WHERE id IS NOT NULL AND id <> '') WHERE _rn = 1)"""

#: One version per non-null comment id: greatest score, then least other columns.
CURRENT_COMMENTS = """current_comments AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, post_id ASC NULLS FIRST,
      author ASC NULLS FIRST, body ASC NULLS FIRST, created_utc ASC NULLS FIRST, parent_id ASC NULLS FIRST,
      is_submitter ASC NULLS FIRST) AS _rn
    FROM raw_comments WHERE id IS NOT NULL) WHERE _rn = 1)"""

#: The same choice within each post, for threads: an id seen under two posts stays in both.
POST_COMMENTS = (CURRENT_COMMENTS.replace("current_comments AS", "post_comments AS")
                 .replace("PARTITION BY id", "PARTITION BY post_id, id"))

#: Comments-table rows of the landed documents (both ids present), with the document's community.
LANDED_COMMENTS = """landed AS (
  SELECT post_id, community, c.id AS comment_id, c.body AS comment_body, c.created_utc
  FROM (SELECT id AS post_id, community, unnest(comments) AS c FROM thread_docs)
  WHERE post_id IS NOT NULL AND c.id IS NOT NULL)"""
