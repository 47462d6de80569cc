"""Threads: assembling posts with their comments, and turning thread documents into the
``posts`` and ``comments`` tables.

The same functions serve the batch load and each streaming micro-batch: they are stateless
projections and an ``explode``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from threadlens.functions.times import epoch_to_timestamp, processing_time
from threadlens.operators.dedupe import current_comments, current_posts
from threadlens.operators.joins import broadcast_if_bounded
from threadlens.operators.sentiment import classify_sentiment
from threadlens.schemas import COMMENT_FIELDS

#: A post whose author is missing is stored as "None"; a comment's as "[deleted]".
MISSING_POST_AUTHOR = "None"
MISSING_COMMENT_AUTHOR = "[deleted]"

POST_COLUMNS = ["id", "title", "url", "score", "author", "created_utc", "num_comments", "selftext", "community"]
COMMENT_COLUMNS = [f.name for f in COMMENT_FIELDS.fields]


def post_records(posts: DataFrame, missing_author: str = MISSING_POST_AUTHOR) -> DataFrame:
    """The nine post fields of a thread document; a missing author becomes ``missing_author``."""
    return posts.select(*[F.coalesce("author", F.lit(missing_author)).alias("author") if c == "author" else F.col(c)
                          for c in POST_COLUMNS])


def comment_records(comments: DataFrame, missing_author: str = MISSING_COMMENT_AUTHOR) -> DataFrame:
    """``post_id`` plus the seven comment fields; a missing author becomes ``missing_author``."""
    return comments.select("post_id", *[F.coalesce("author", F.lit(missing_author)).alias("author") if c == "author"
                                        else F.col(c) for c in COMMENT_COLUMNS])


def valid_posts(posts: DataFrame) -> DataFrame:
    """Drop posts whose id is null or empty."""
    return posts.where(F.col("id").isNotNull() & (F.col("id") != ""))


def latest_posts(posts: DataFrame, n: int = 100, group: str = "community") -> DataFrame:
    """Newest ``n`` posts per community (created_utc descending, nulls last, then id ascending,
    nulls last), with their ``rank``. Rows with a null community are left out.

    Planned as a ``WindowGroupLimit``: every map task keeps its own best ``n`` per community
    before the shuffle, so even a community holding a third of all posts sends at most ``n``
    rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last("created_utc"), F.asc_nulls_last("id"))
    return (posts.where(F.col(group).isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def collect_comments(comments: DataFrame) -> DataFrame:
    """All comments of a post gathered into one array ordered by created_utc, then id.

    ``collect_list`` aggregates partially on the map side; the ordering key is carried first in
    each struct so one ``array_sort`` orders the array, then the fields are put in document order.
    """
    packed = F.struct(F.col("created_utc").alias("_t"), F.col("id").alias("_i"),
                      *[F.col(c) for c in COMMENT_COLUMNS])
    return (comments.groupBy("post_id")
            .agg(F.array_sort(F.collect_list(packed)).alias("_c"))
            .select(F.col("post_id").alias("_post_id"),
                    F.transform("_c", lambda s: F.struct(*[s[c].alias(c) for c in COMMENT_COLUMNS])).alias("comments")))


def comments_of(posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """One version of every comment under each of ``posts``.

    Comments of other posts are dropped first (a semi-join on post id), so they never reach the
    shuffle that chooses versions.
    """
    wanted = posts.select(F.col("id").alias("post_id")).distinct()
    return comment_records(current_comments(raw_comments.join(wanted, "post_id", "left_semi"), ("post_id", "id")))


def assemble_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Attach to each post the array of its comments; a post without comments gets ``[]``."""
    collected = collect_comments(comments)
    joined = posts.join(collected, posts["id"] == collected["_post_id"], "left")
    return joined.select(*POST_COLUMNS,
                         F.coalesce("comments", F.array().cast(ArrayType(COMMENT_FIELDS))).alias("comments"))


def threads_for_posts(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """A thread document for every distinct non-empty post id, holding all its comments."""
    posts = post_records(current_posts(raw_posts))
    return assemble_threads(posts, comments_of(posts, raw_comments))


def manifest_communities(manifests: DataFrame) -> DataFrame:
    """Every distinct non-null community name listed in any manifest."""
    return (manifests.select(F.explode("all_communities").alias("community"))
            .where(F.col("community").isNotNull()).distinct())


def build_threads(raw_posts: DataFrame, raw_comments: DataFrame, communities: DataFrame, n: int = 100) -> DataFrame:
    """The assembly stage: for each listed community its newest ``n`` posts, each with all its
    comments. The limit applies before the id check, so a post with a null or empty id uses up a
    slot. ``communities`` holds one ``community`` column."""
    names, _ = broadcast_if_bounded(communities)
    candidates = current_posts(raw_posts, keep_empty_id=True, keep_null_id=True).join(names, "community", "left_semi")
    newest = valid_posts(latest_posts(candidates, n)).drop("rank")
    posts = post_records(newest)
    return assemble_threads(posts, comments_of(posts, raw_comments))


def posts_table(threads: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per thread document in the posts table layout (before its contract is enforced)."""
    return threads.select("id", "title", "url", "score", "author", "num_comments", "selftext", "community",
                          epoch_to_timestamp(F.col("created_utc")).alias("post_date"),
                          processing_time(now).alias("processing_time"))


def explode_comments(threads: DataFrame, fields: tuple[str, ...], carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per comment element with ``post_id``, the requested comment ``fields`` (as
    ``c.<field>``) and the ``carry`` document columns. A null or empty array gives no rows.

    Each field is taken as its own array (``comments.<field>``) and the arrays are zipped before
    the explode, so the Parquet scan reads only those nested fields.
    """
    zipped = F.arrays_zip(*[F.col(f"comments.{f}").alias(f) for f in fields])
    return threads.select(F.col("id").alias("post_id"), *carry, F.explode(zipped).alias("c"))


def comments_table(threads: DataFrame, now: dt.datetime | None = None, scorer=None,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per comment element of each thread document, with its sentiment label.

    ``explode`` (not ``explode_outer``): a null or empty array gives no rows. The stored body
    stays whole; only the scorer's input is cut. ``carry`` names document columns to keep
    after the table columns.
    """
    flat = explode_comments(threads, ("id", "author", "body", "score", "created_utc"), carry).select(
        "post_id",
        F.col("c.id").alias("comment_id"),
        F.col("c.author").alias("comment_author"),
        F.col("c.body").alias("comment_body"),
        F.col("c.score").alias("comment_score"),
        epoch_to_timestamp(F.col("c.created_utc")).alias("comment_date"),
        processing_time(now).alias("processing_time"),
        *carry,
    )
    labelled = classify_sentiment(flat, "comment_body", scorer=scorer)
    return labelled.select(*[c for c in labelled.columns if c not in carry], *carry)
