"""Loading jobs: thread documents and fetched rows into the ``posts`` and ``comments`` tables,
with table contracts enforced and rejects kept aside; exports of thread documents as JSON; keyed
merges; and a posts table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.times import epoch_to_timestamp, processing_time, timestamp_utc_day
from threadlens.operators.dedupe import comment_version_order, post_version_order
from threadlens.operators.merge import merge_into_buckets, read_buckets
from threadlens.operators.sentiment import classify_sentiment
from threadlens.operators.threads import comments_table, posts_table
from threadlens.plans.sqlparts import CURRENT_COMMENTS, CURRENT_POSTS
from threadlens.schemas import COMMENTS_TABLE, POSTS_TABLE
from threadlens.session import run_folder
from threadlens.sources.contracts import append_table, conform_to_table, read_table_folder
from threadlens.sources.tables import read_table
from threadlens.sources.threads import (THREAD_COLUMNS, bad_id_reason, read_thread_files, read_threads,
                                        write_thread_files, write_thread_lines)


def load_table(spark: SparkSession, rows: DataFrame, contract: T.StructType, folder: str) -> DataFrame:
    """Append the rows that satisfy ``contract`` to ``<folder>/table`` and the rest, with their
    original columns, to ``<folder>/rejects``; return the table read back."""
    accepted, rejected = conform_to_table(rows, contract)
    append_table(accepted, f"{folder}/table")
    append_table(rejected, f"{folder}/rejects")
    return read_table_folder(spark, f"{folder}/table", contract)


def landed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed thread documents read against the fixed nested schema."""
    return read_table(spark, data_dir, "thread_docs").select(*THREAD_COLUMNS)


def ingest_threads_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load landed documents into the posts table: one row per document with an id."""
    rows = posts_table(landed_documents(spark, data_dir))
    return load_table(spark, rows, POSTS_TABLE, run_folder(spark, "ingest_threads_posts"))


def ingest_threads_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load every comment of the landed documents into the comments table with its label."""
    rows = comments_table(landed_documents(spark, data_dir))
    return load_table(spark, rows, COMMENTS_TABLE, run_folder(spark, "ingest_threads_comments"))


def conform_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched posts in the posts-table layout; rows without an id go to the rejects."""
    raw = read_table(spark, data_dir, "raw_posts")
    rows = raw.select("*", epoch_to_timestamp(F.col("created_utc")).alias("post_date"),
                      processing_time().alias("processing_time"))
    folder = run_folder(spark, "conform_raw_posts")
    accepted, rejected = conform_to_table(rows, POSTS_TABLE)
    append_table(accepted, f"{folder}/table")
    append_table(rejected.select(*raw.columns), f"{folder}/rejects")
    return read_table_folder(spark, f"{folder}/table", POSTS_TABLE)


def conform_raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched comments in the comments-table layout with sentiment; rows without a post id or a
    comment id go to the rejects with their original columns."""
    raw = read_table(spark, data_dir, "raw_comments")
    rows = classify_sentiment(raw.select(
        "*",
        F.col("id").alias("comment_id"), F.col("author").alias("comment_author"),
        F.col("body").alias("comment_body"), F.col("score").alias("comment_score"),
        epoch_to_timestamp(F.col("created_utc")).alias("comment_date"),
        processing_time().alias("processing_time")), "comment_body")
    folder = run_folder(spark, "conform_raw_comments")
    accepted, rejected = conform_to_table(rows, COMMENTS_TABLE)
    append_table(accepted, f"{folder}/table")
    append_table(rejected.select(*raw.columns), f"{folder}/rejects")
    return read_table_folder(spark, f"{folder}/table", COMMENTS_TABLE)


def quarantine_bad_thread_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents that cannot be stored or named by their id, with the reason."""
    docs = read_table(spark, data_dir, "thread_docs")
    return (docs.select("id", "landed_at", bad_id_reason(F.col("id")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def export_thread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every document as JSON Lines and read them back with the fixed schema."""
    folder = run_folder(spark, "export_thread_lines")
    write_thread_lines(landed_documents(spark, data_dir), folder)
    return read_threads(spark, folder, multiline=False)


def export_thread_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each storable document as one JSON object file named by its post id (the latest
    landing of an id wins) and read the files back."""
    docs = read_table(spark, data_dir, "thread_docs").where(bad_id_reason(F.col("id")).isNull())
    latest = docs.withColumn("_n", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("landed_at"))))
    latest = latest.where(F.col("_n") == 1).select(*THREAD_COLUMNS)
    folder = run_folder(spark, "export_thread_files")
    write_thread_files(latest, folder, parallelism=int(spark.conf.get("spark.sql.shuffle.partitions"))).count()
    return read_thread_files(spark, folder)


def write_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts table of the landed documents partitioned by UTC post day and report the
    rows in each partition, read back from what was written."""
    rows = posts_table(landed_documents(spark, data_dir))
    accepted, _ = conform_to_table(rows, POSTS_TABLE)
    folder = run_folder(spark, "write_posts_by_day")
    # Each day's rows come together in files of a sensible size; a large day is split over tasks.
    (accepted.withColumn("post_day", timestamp_utc_day(F.col("post_date")))
     .hint("rebalance", "post_day").write.partitionBy("post_day").parquet(folder))
    written = spark.read.schema(T.StructType(POSTS_TABLE.fields + [T.StructField("post_day", T.DateType())])).parquet(folder)
    return written.groupBy("post_day").agg(F.count(F.lit(1)).alias("posts"))


def upsert_posts_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetched posts into a posts table keyed by id and return it. Further fetches merge into the same
    table, and merging the same rows again changes nothing (see ``operators.merge``)."""
    raw = read_table(spark, data_dir, "raw_posts").where(F.col("id").isNotNull() & (F.col("id") != ""))
    table = run_folder(spark, "upsert_posts_by_id")
    merge_into_buckets(raw, table, ["id"], post_version_order())
    return read_buckets(spark, table).select("id", "title", "url", "score", "author", "num_comments", "selftext", "community",
                                             epoch_to_timestamp(F.col("created_utc")).alias("post_date"))


def upsert_comments_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetched and edited comments into a comments table keyed by comment id and
    return it; like posts, further fetches merge into the same table."""
    raw = read_table(spark, data_dir, "raw_comments").where(F.col("id").isNotNull())
    table = run_folder(spark, "upsert_comments_by_id")
    merge_into_buckets(raw, table, ["id"], comment_version_order())
    return read_buckets(spark, table).select("id", "post_id", "author", "body", "score", epoch_to_timestamp(F.col("created_utc")).alias("comment_date"),
                                             "parent_id", "is_submitter")


# Reference SQL (DuckDB) stating what the jobs above return.

QUARANTINE_SQL = """
SELECT id, landed_at, CASE WHEN id IS NULL THEN 'null_id' WHEN id = '' THEN 'empty_id' ELSE 'bad_id_chars' END AS reason
FROM thread_docs WHERE id IS NULL OR id = '' OR contains(id, '/') OR contains(id, chr(92))"""

THREAD_LINES_SQL = "SELECT * EXCLUDE (landed_at) FROM thread_docs"

THREAD_FILES_SQL = """
SELECT * EXCLUDE (landed_at, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) AS _rn FROM thread_docs
  WHERE id IS NOT NULL AND id <> '' AND NOT contains(id, '/') AND NOT contains(id, chr(92))) WHERE _rn = 1"""

UPSERT_POSTS_SQL = f"""
WITH {CURRENT_POSTS}
SELECT id, title, url, score, author, num_comments, selftext, community,
       to_timestamp(floor(created_utc)) AT TIME ZONE 'UTC' AS post_date FROM current_posts"""

UPSERT_COMMENTS_SQL = f"""
WITH {CURRENT_COMMENTS}
SELECT id, post_id, author, body, score, to_timestamp(floor(created_utc)) AT TIME ZONE 'UTC' AS comment_date,
       parent_id, is_submitter FROM current_comments"""

POSTS_BY_DAY_SQL = """
SELECT CAST(to_timestamp(floor(created_utc)) AT TIME ZONE 'UTC' AS DATE) AS post_day, count(*) AS posts
FROM thread_docs WHERE id IS NOT NULL GROUP BY ALL"""
