"""Approximate and similarity jobs: distinct commenters, score quantiles, top commenters,
sampled shares, similar communities and commenter overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.operators import overlap, similarity, sketches
from threadlens.operators.dedupe import current_comments, current_posts
from threadlens.sources.tables import read_table


def _post_communities(spark, data_dir):
    return current_posts(read_table(spark, data_dir, "raw_posts")).select(F.col("id").alias("post_id"), "community")


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenters per community from per-post HyperLogLog sketches."""
    raw_posts = read_table(spark, data_dir, "raw_posts")
    post_groups = (raw_posts.where(F.col("id").isNotNull() & F.col("community").isNotNull())
                   .select(F.col("id").alias("post_id"), "community").distinct())
    comments = read_table(spark, data_dir, "raw_comments").select("post_id", "author")
    estimates = sketches.distinct_per_group(comments, "author", "post_id", "community", post_groups)
    return estimates.select("community", F.col("estimate").alias("commenters"))


def approx_comment_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of comment score per community (an observed score)."""
    per_post = current_comments(read_table(spark, data_dir, "raw_comments")).groupBy("post_id", "score").agg(
        F.count(F.lit(1)).alias("_w"))
    placed = per_post.join(_post_communities(spark, data_dir).where(F.col("community").isNotNull()), "post_id")
    counts = placed.groupBy("community", "score").agg(F.sum("_w").alias("_w"))
    q = sketches.discrete_quantiles(counts, "community", "score", "_w", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("community", F.col("_n").cast("long").alias("comments"), "p50", "p90", "p99")


def approx_top_commenters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most prolific commenters with counts, from bounded-memory summaries."""
    counts = sketches.heavy_hitters(read_table(spark, data_dir, "raw_comments"), "author", k)
    # At most k rows reach the window.
    return counts.select(F.row_number().over(Window.orderBy(F.desc("count"), F.asc("item"))).alias("rank"),
                      F.col("item").alias("author"), F.col("count").alias("comments"))


def similar_communities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every community, the ``k`` most similar others by embedding cosine (exact)."""
    return similarity.exact_neighbours(read_table(spark, data_dir, "communities"), k)


def approx_similar_communities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate ``k`` nearest communities by cosine, searching only nearby k-means cells."""
    return similarity.approximate_neighbours(read_table(spark, data_dir, "communities"), k)


def _incidence(spark, data_dir):
    comments = read_table(spark, data_dir, "raw_comments")
    raw_posts = read_table(spark, data_dir, "raw_posts")
    post_groups = raw_posts.where(F.col("id").isNotNull()).select(F.col("id").alias("post_id"), "community").distinct()
    return overlap.commenter_sets(comments, post_groups)


def community_commenter_overlap(spark: SparkSession, data_dir: str, k: int = 5,
                                heavy_degree: int | None = None) -> DataFrame:
    """For every community, the ``k`` communities whose commenters overlap most (exact Jaccard)."""
    return overlap.exact_overlap_topk(_incidence(spark, data_dir), k, heavy_degree)


def approx_community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sizeable communities with strongly overlapping commenters (Jaccard of a quarter or more)."""
    return overlap.overlapping_pairs(_incidence(spark, data_dir))


# Reference SQL (DuckDB) stating what the exact jobs above return.

COMMENTER_OVERLAP_SQL = """
WITH post_groups AS (SELECT DISTINCT id AS post_id, community FROM raw_posts WHERE id IS NOT NULL AND community IS NOT NULL),
inc AS (SELECT DISTINCT g.community, c.author FROM raw_comments c JOIN post_groups g ON c.post_id = g.post_id
        WHERE c.author IS NOT NULL),
sizes AS (SELECT community, count(*) AS n FROM inc GROUP BY community),
pairs AS (SELECT a.community AS a, b.community AS b, count(*) AS shared FROM inc a JOIN inc b
          ON a.author = b.author AND a.community <> b.community GROUP BY ALL),
scored AS (SELECT p.a, p.b, p.shared, p.shared / (sa.n + sb.n - p.shared) AS jaccard
           FROM pairs p JOIN sizes sa ON sa.community = p.a JOIN sizes sb ON sb.community = p.b)
SELECT * FROM (SELECT a AS community, CAST(row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS INT) AS rank,
                      b AS other, shared, jaccard FROM scored) WHERE rank <= 5"""

SIMILAR_COMMUNITIES_SQL = """
WITH v AS (SELECT display_name, CAST(embedding AS DOUBLE[]) AS e FROM communities
           WHERE embedding IS NOT NULL AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
pairs AS (SELECT a.display_name, b.display_name AS other,
                 list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS similarity
          FROM v a JOIN v b ON len(a.e) = len(b.e) AND a.display_name <> b.display_name)
SELECT * FROM (SELECT display_name, CAST(row_number() OVER (PARTITION BY display_name ORDER BY similarity DESC, other) AS INT) AS rank,
                      other, similarity FROM pairs) WHERE rank <= 10"""
