"""Comment sentiment as native expressions.

A scorer maps text to a label (POSITIVE, NEGATIVE or anything else) and a confidence score;
``sentiment_bucket`` then maps that pair to one of six labels. The lexicon scorer here is a
deterministic scorer that runs entirely inside Spark's expression engine (one regular
expression pass per row); model scorers live in ``threadlens.operators.inference`` and feed the
same bucket function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.text import TEXT_LIMIT, truncate_text

#: Word weights of the lexicon scorer: whole ASCII-letter tokens, compared case-insensitively.
LEXICON = {"superb": 2, "good": 1, "bad": -1, "awful": -2}

#: The six output labels, as stored (French, with accents). ``neutral`` marks absent text and
#: ``neutre`` a text the scorer gave no verdict for; both spellings are kept on purpose.
VERY_POSITIVE = "très positif"
POSITIVE = "positif"
NEUTRE = "neutre"
NEUTRAL = "neutral"
NEGATIVE = "négatif"
VERY_NEGATIVE = "très négatif"
SENTIMENT_LABELS = [VERY_POSITIVE, POSITIVE, NEUTRE, NEUTRAL, NEGATIVE, VERY_NEGATIVE]

#: Scores strictly above this confidence get the "très" labels.
STRONG_CONFIDENCE = 0.8


def _lexicon_pattern(words) -> str:
    # (?i) is ASCII-only in Java regex; the look-arounds make hits whole ASCII-letter tokens.
    alternatives = "|".join(sorted(words))
    return f"(?i)(?<![a-z])({alternatives})(?![a-z])"


def lexicon_weight_sum(text: Column, lexicon: dict[str, int] = LEXICON, limit: int = TEXT_LIMIT) -> Column:
    """Sum of lexicon weights over the tokens of the first ``limit`` code points of ``text``."""
    hits = F.regexp_extract_all(truncate_text(text, limit), F.lit(_lexicon_pattern(lexicon)), 1)

    def weight(token: Column) -> Column:
        word = F.lower(token)
        cases = reduce(lambda acc, kv: acc.when(word == kv[0], F.lit(kv[1])),
                       list(lexicon.items())[1:],
                       F.when(word == list(lexicon)[0], F.lit(list(lexicon.values())[0])))
        return cases.otherwise(F.lit(0))

    return F.aggregate(hits, F.lit(0), lambda acc, token: acc + weight(token))


def lexicon_label_and_score(text: Column, lexicon: dict[str, int] = LEXICON, limit: int = TEXT_LIMIT):
    """The lexicon scorer: ``(label, score)`` with label by the sign of the weight sum ``z`` and
    score ``1 / (1 + exp(-|z|))``."""
    return label_and_score(lexicon_weight_sum(text, lexicon, limit))


def label_and_score(z: Column):
    """Label and score of a weight sum."""
    label = F.when(z > 0, F.lit("POSITIVE")).when(z < 0, F.lit("NEGATIVE")).otherwise(F.lit("NEUTRAL"))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(z).cast("double")))
    return label, score


def sentiment_bucket(text: Column, label: Column, score: Column) -> Column:
    """Map a scorer's ``(label, score)`` to one of six labels; first matching rule wins.

    Null or empty text is ``neutral`` (whitespace is not empty). POSITIVE/NEGATIVE split at a
    confidence strictly above 0.8. Any other label, a null label or a NaN score is ``neutre``.
    """
    score = score.cast("double")
    confident = score.isNotNull() & ~F.isnan(score)
    return (
        F.when(text.isNull() | (text == ""), F.lit(NEUTRAL))
        .when((label == "POSITIVE") & confident & (score > STRONG_CONFIDENCE), F.lit(VERY_POSITIVE))
        .when((label == "POSITIVE") & confident, F.lit(POSITIVE))
        .when((label == "NEGATIVE") & confident & (score > STRONG_CONFIDENCE), F.lit(VERY_NEGATIVE))
        .when((label == "NEGATIVE") & confident, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRE))
    )


def lexicon_sentiment(text: Column, lexicon: dict[str, int] = LEXICON, limit: int = TEXT_LIMIT) -> Column:
    """Six-label sentiment of ``text`` with the lexicon scorer.

    The weight sum is bound by ``transform`` over an array that holds it alone, so the words are
    counted once and not again in each branch of the label.
    """
    total = F.array(lexicon_weight_sum(text, lexicon, limit))
    return F.transform(total, lambda z: sentiment_bucket(text, *label_and_score(z)))[0]
