"""Choosing one version per key.

Fetches repeat: the same post or comment arrives several times, re-fetched with a higher
score or edited. Every job picks one version per id by a fixed total order, so results do not
depend on file or partition order. The pick is a ``row_number() = 1`` window filter, which
Spark plans as a ``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only
its best row per id before anything is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POST_TIEBREAK = ["title", "url", "author", "created_utc", "selftext", "community"]
COMMENT_TIEBREAK = ["post_id", "author", "body", "created_utc", "parent_id", "is_submitter"]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def post_version_order() -> list[Column]:
    """Greatest ``num_comments``, then greatest ``score``, then least remaining columns
    (ascending, nulls first)."""
    return [F.desc_nulls_last("num_comments"), F.desc_nulls_last("score")] + [F.asc_nulls_first(c) for c in POST_TIEBREAK]


def comment_version_order() -> list[Column]:
    """Greatest ``score``, then least remaining columns (ascending, nulls first)."""
    return [F.desc_nulls_last("score")] + [F.asc_nulls_first(c) for c in COMMENT_TIEBREAK]


def current_posts(raw_posts: DataFrame, keep_empty_id: bool = False, keep_null_id: bool = False) -> DataFrame:
    """One row per post id in its latest fetched version.

    By default only non-empty ids are kept. ``keep_empty_id`` collapses the '' rows like any
    other id; ``keep_null_id`` passes rows with a null id through one by one (they cannot be
    matched to each other).
    """
    valid = F.col("id").isNotNull() if keep_empty_id else (F.col("id").isNotNull() & (F.col("id") != ""))
    picked = first_per_key(raw_posts.where(valid), ["id"], post_version_order())
    if keep_null_id:
        picked = picked.unionByName(raw_posts.where(F.col("id").isNull()))
    return picked


def current_comments(raw_comments: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per non-null comment id: the greatest score, then least remaining columns.

    With ``keys=("post_id", "id")`` an id seen under two posts keeps a version under each."""
    return first_per_key(raw_comments.where(F.col("id").isNotNull()), list(keys), comment_version_order())
