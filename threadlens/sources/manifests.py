"""Manifests: per subject, the ordered list of chosen community names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.schemas import MANIFESTS


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest JSON (one object per file); malformed JSON fails the read."""
    return spark.read.schema(MANIFESTS).option("multiLine", True).option("mode", "FAILFAST").json(path)


def manifest_names(manifests: DataFrame) -> DataFrame:
    """One row per non-null listed name with its 1-based ``position`` in the original list
    (null elements count). A null or empty list gives no rows."""
    return (manifests.select("subject", F.posexplode("all_communities").alias("pos", "name"))
            .where(F.col("name").isNotNull())
            .select("subject", (F.col("pos") + 1).alias("position"), "name"))


def manifest_errors(manifests: DataFrame) -> DataFrame:
    """Manifests that cannot be used: their list of names is missing."""
    return manifests.where(F.col("all_communities").isNull()).select(
        "subject", F.lit("missing community list").alias("error"))


def require_lists(manifests: DataFrame) -> DataFrame:
    """Fail the job when any manifest has a null list (the strict reading mode)."""
    return manifests.withColumn("all_communities", F.coalesce(
        "all_communities", F.raise_error(F.concat(F.lit("manifest without a community list: "),
                                                  F.coalesce("subject", F.lit("null")))).cast("array<string>")))


def write_manifests(manifests: DataFrame, path: str) -> None:
    """Save manifests as one JSON object file per subject, replacing earlier output in ``path``."""
    (manifests.select("subject", "all_communities").write.mode("overwrite")
     .option("maxRecordsPerFile", 1).option("ignoreNullFields", "false").json(path))
