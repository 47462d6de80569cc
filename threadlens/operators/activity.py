"""Community activity from the recency and spacing of its newest posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.dedupe import first_per_key, POST_TIEBREAK

DAY = 86400.0


def epoch(as_of: dt.datetime) -> float:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.timestamp()


def dated_posts(raw_posts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Posts usable for activity: a non-empty id, a time no later than ``as_of``, one row per id
    (the latest time; ties by the usual version order)."""
    cutoff = epoch(as_of)
    usable = raw_posts.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("created_utc").isNotNull()
                             & (F.col("created_utc") <= cutoff))
    order = [F.desc("created_utc"), F.desc_nulls_last("num_comments"), F.desc_nulls_last("score")] + \
        [F.asc_nulls_first(c) for c in POST_TIEBREAK]
    return first_per_key(usable, ["id"], order)


def recent_posts(posts: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` posts per non-null community with ``rank`` (1 = newest, ties by id)."""
    w = Window.partitionBy("community").orderBy(F.desc("created_utc"), F.asc("id"))
    return posts.where(F.col("community").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def post_gaps(recent: DataFrame) -> DataFrame:
    """Seconds between each recent post and the next older kept one (null for the oldest).

    Runs on the output of ``recent_posts``, which is already partitioned by community, so the
    second window adds no shuffle."""
    w = Window.partitionBy("community").orderBy("rank")
    return recent.withColumn("gap_seconds", F.col("created_utc") - F.lead("created_utc").over(w))


def activity_score(communities: DataFrame, recent: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Mean of a recency score and a posting-frequency score per catalogue community.

    ``age`` is days since the newest post, ``gap`` the mean spacing in days over the recent posts
    (``age`` when there is one post); activity = (1/(1+age) + 1/(1+gap)) / 2, and 0.0 without
    posts."""
    now = epoch(as_of)
    stats = recent.groupBy("community").agg(F.max("created_utc").alias("_newest"), F.min("created_utc").alias("_oldest"),
                                            F.count(F.lit(1)).cast("int").alias("posts_used"))
    age = (F.lit(now) - F.col("_newest")) / DAY
    gap = F.when(F.col("posts_used") > 1, (F.col("_newest") - F.col("_oldest")) / (F.col("posts_used") - 1) / DAY).otherwise(age)
    joined = communities.join(stats, communities["display_name"] == stats["community"], "left")
    return joined.select(
        "display_name",
        F.coalesce("posts_used", F.lit(0)).alias("posts_used"),
        F.when(F.col("posts_used").isNull(), F.lit(0.0)).otherwise((1 / (1 + age) + 1 / (1 + gap)) / 2).alias("activity"))
