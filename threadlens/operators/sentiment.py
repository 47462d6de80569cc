"""Sentiment classification of a text column with a pluggable scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.sentiment import LEXICON, lexicon_label_and_score, lexicon_sentiment, sentiment_bucket
from threadlens.functions.text import TEXT_LIMIT


class LexiconScorer:
    """Word-weight scorer evaluated as native expressions (no Python at run time)."""

    def __init__(self, lexicon: dict[str, int] = LEXICON, limit: int = TEXT_LIMIT):
        self.lexicon = lexicon
        self.limit = limit

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        label, score = lexicon_label_and_score(F.col(text_col), self.lexicon, self.limit)
        return df.withColumns({"_label": label, "_score": score})


def classify_sentiment(df: DataFrame, text_col: str, scorer=None, out_col: str = "sentiment") -> DataFrame:
    """Add ``out_col``: one of six sentiment labels for ``text_col``.

    ``scorer`` adds ``_label`` and ``_score`` columns (``LexiconScorer`` by default; see
    ``threadlens.operators.inference`` for batched model scorers).
    """
    scorer = scorer or LexiconScorer()
    if isinstance(scorer, LexiconScorer):
        return df.withColumn(out_col, lexicon_sentiment(F.col(text_col), scorer.lexicon, scorer.limit))
    scored = scorer.score(df, text_col)
    return scored.withColumn(out_col, sentiment_bucket(F.col(text_col), F.col("_label"), F.col("_score"))).drop("_label", "_score")
