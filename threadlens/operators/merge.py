"""Keyed merges without a transactional table format.

A merge keeps one row per key under a fixed total order over the row's own values (not its arrival). So merging
batches in any order or split gives the same table, and merging a batch twice changes nothing. Tables are
stored in buckets by a hash of the key, and a merge rewrites only the buckets that its rows fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.dedupe import first_per_key
from threadlens.sources.tables import read_if_there

BUCKETS = 64


def merge_by_key(current: DataFrame | None, incoming: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The merged table: one row per key, the first under ``order`` among current and incoming."""
    rows = incoming if current is None else current.unionByName(incoming)
    return first_per_key(rows, keys, order)


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """A table written by ``merge_into_buckets`` (none if there is none), with its ``_bucket`` column."""
    return read_if_there(lambda: spark.read.parquet(path))


def merge_into_buckets(incoming: DataFrame, path: str, keys: list[str], order: list[Column], buckets: int = BUCKETS) -> None:
    """Merge ``incoming`` into the table at ``path``, which is created if need be.

    ``buckets`` stays the same over the life of a table; choose it so that a bucket fits a few tasks. A
    bucket is replaced when all merged rows are written. Should the job end half-way through replacing them, merge the
    same rows again. One merge at a time may run on a table.
    """
    spark = incoming.sparkSession
    placed = incoming.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    current = read_buckets(spark, path)
    if current is not None:
        touched = [row[0] for row in placed.select("_bucket").distinct().collect()]
        current = current.where(F.col("_bucket").isin(touched))
    merged = merge_by_key(current, placed, ["_bucket", *keys], order)
    (merged.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(path))
