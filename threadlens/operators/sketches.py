"""Approximate aggregates that stay mergeable, so hot keys are reduced before any shuffle.

- Distinct counts: one HyperLogLog sketch per post (DataSketches, built into Spark), unioned per
  community. The megathread contributes one sketch, not one row per comment.
- Quantiles: comment counts per (community, score) followed by a running sum within the
  community; the result is an observed score with exact rank, from a table whose size is
  bounded by the number of distinct scores rather than the number of comments.
- Heavy hitters: Spark's frequent-items sketch, one per task, merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_per_group(rows: DataFrame, item: str, part: str, group: str, part_groups: DataFrame,
                       lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct ``item`` per ``group``; ``rows`` are first sketched per ``part`` and
    ``part_groups`` maps each part to its groups (a part may belong to several)."""
    sketches = rows.where(F.col(item).isNotNull()).groupBy(part).agg(F.hll_sketch_agg(item, lg_config_k).alias("_sk"))
    per_group = sketches.join(part_groups, part).groupBy(group).agg(F.hll_union_agg("_sk").alias("_sk"))
    return per_group.select(group, F.hll_sketch_estimate("_sk").cast("double").alias("estimate"))


def discrete_quantiles(counts: DataFrame, group: str, value: str, weight: str, quantiles: dict[str, float]) -> DataFrame:
    """For each group and each named quantile q, the least ``value`` whose cumulative ``weight``
    reaches q times the group's total. ``counts`` holds one row per (group, value)."""
    w = Window.partitionBy(group).orderBy(value)
    running = (counts.withColumn("_cum", F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_n", F.sum(weight).over(Window.partitionBy(group))))
    picks = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(value))).alias(name) for name, q in quantiles.items()]
    return running.groupBy(group).agg(F.first("_n").alias("_n"), *picks)


def heavy_hitters(df: DataFrame, column: str, k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` as (item, count), estimated by a
    frequent-items sketch of ``tracked`` counters per task. A count is off by at most about
    2.7 / ``tracked`` of all rows."""
    top = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_item")).agg(
        F.expr(f"approx_top_k(_item, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.inline("_top"))
