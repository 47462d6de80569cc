"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its least node.

    Each round a node takes the least name among its neighbours and then the name of that name, so
    names travel along chains in steps that double. The rounds end when no name changes.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        heard = (both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                 .agg(F.min("component").alias("heard")))
        nearest = names.join(heard, "node").select("node", F.col("component").alias("before"), F.least("component", "heard").alias("name"))
        further = names.select(F.col("node").alias("name"), F.col("component").alias("next"))
        after = stored(nearest.join(further, "name").select("node", "before", F.least("name", "next").alias("component")), "components")
        names = after.drop("before")
        if after.where("component <> before").isEmpty():
            return names
