"""Native column functions. Every function here maps Columns to a Column and stays JVM-side."""

from threadlens.functions.categories import CATEGORY_KEYWORDS, categorize
from threadlens.functions.sentiment import (
    LEXICON,
    SENTIMENT_LABELS,
    lexicon_label_and_score,
    lexicon_sentiment,
    lexicon_weight_sum,
    sentiment_bucket,
)
from threadlens.functions.text import profile_text, truncate_text, was_truncated
from threadlens.functions.times import epoch_to_timestamp, processing_time, timestamp_utc_day, utc_day, utc_hour
from threadlens.functions.vectors import cosine_similarity, popularity_score, relevance_score, vector_norm

__all__ = [
    "CATEGORY_KEYWORDS", "categorize", "LEXICON", "SENTIMENT_LABELS", "lexicon_label_and_score",
    "lexicon_sentiment", "lexicon_weight_sum", "sentiment_bucket", "profile_text", "truncate_text",
    "was_truncated", "epoch_to_timestamp", "processing_time", "timestamp_utc_day", "utc_day", "utc_hour",
    "cosine_similarity", "popularity_score", "relevance_score", "vector_norm",
]
