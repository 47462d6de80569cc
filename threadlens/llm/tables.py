"""Intermediate tables and distributed ranks shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.session import run_folder

#: Frees the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage with a copy every executor can reach, so a lost executor costs only
    its running tasks, and columns such as row numbers keep the values they were written with. The
    shuffle files of the write are freed as soon as it ends.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """Add the position columns that ``rank_within`` needs; store the result before ranking."""
    return df.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})


def rank_within(df: DataFrame, key: str, rank: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in stored order.

    ``df`` carries the columns of ``numbered`` as stored values. Rows are ranked inside
    (key, part) and shifted by the counts of earlier parts, so no task ever holds all rows of a
    frequent key.
    """
    counts = df.groupBy(key, "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(F.col(key).alias("_key"), F.col("_part").alias("_of"),
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    local = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_row")) - 1
    return (df.withColumn("_local", local)
            .join(shifts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")))
            .withColumn(rank, F.col("_local") + F.col("_shift"))
            .drop("_local", "_shift", "_key", "_of", "_part", "_row"))
