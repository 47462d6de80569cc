"""Sentiment jobs: labels per comment and per post, and counts by community, day, category,
post and submitter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.categories import categorize
from threadlens.functions.sentiment import (NEGATIVE, NEUTRAL, NEUTRE, POSITIVE, VERY_NEGATIVE,
                                            VERY_POSITIVE, lexicon_sentiment)
from threadlens.functions.text import was_truncated
from threadlens.functions.times import utc_day
from threadlens.operators.dedupe import current_comments, current_posts
from threadlens.operators.sentiment import classify_sentiment
from threadlens.operators.threads import explode_comments
from threadlens.plans.sqlparts import CURRENT_COMMENTS, CURRENT_POSTS, LANDED_COMMENTS, category_sql, sentiment_sql
from threadlens.sources.tables import read_table


def landed_comment_labels(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = (),
                          fields: tuple[str, ...] = ()) -> DataFrame:
    """Sentiment of every comment element of the landed documents that would enter the comments
    table (both ids present), with the ``carry`` document columns and extra comment ``fields``.
    Only the nested fields used are read."""
    docs = read_table(spark, data_dir, "thread_docs")
    rows = explode_comments(docs, ("id", "body") + fields, carry).where(
        F.col("post_id").isNotNull() & F.col("c.id").isNotNull())
    return rows.select("post_id", *carry, *[F.col(f"c.{f}").alias(f) for f in fields],
                       lexicon_sentiment(F.col("c.body")).alias("sentiment"))


def comment_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched comment row (repeats and null ids included) with its six-label sentiment
    and whether the scorer's input was cut."""
    comments = read_table(spark, data_dir, "raw_comments")
    return comments.select("id", lexicon_sentiment(F.col("body")).alias("sentiment"),
                           was_truncated(F.col("body")).alias("truncated"))


def community_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How commenters feel in each community: labelled comments of the landed threads counted
    by (community, sentiment). Counts aggregate map-side before the shuffle, so a very large
    community costs one partial row per task."""
    rows = landed_comment_labels(spark, data_dir, carry=("community",))
    return rows.groupBy("community", "sentiment").agg(F.count(F.lit(1)).alias("comments"))


def daily_community_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled comments of the landed threads per community, UTC day and sentiment."""
    rows = landed_comment_labels(spark, data_dir, carry=("community",), fields=("created_utc",))
    rows = rows.withColumn("day", utc_day(F.col("created_utc")))
    return rows.groupBy("community", "day", "sentiment").agg(F.count(F.lit(1)).alias("comments"))


def _post_text():
    return F.concat_ws(" ", F.col("title"), F.col("selftext"))


def post_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every distinct post from its title and body joined by a space."""
    posts = current_posts(read_table(spark, data_dir, "raw_posts"))
    text = F.when(F.col("title").isNull() & F.col("selftext").isNull(), F.lit(None).cast("string")).otherwise(_post_text())
    return posts.select("id", "community", lexicon_sentiment(text).alias("sentiment"))


def post_topic_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discussion category of every distinct post by keywords in its title and body."""
    posts = current_posts(read_table(spark, data_dir, "raw_posts"))
    return posts.select("id", "community", categorize(F.col("title"), F.col("selftext")).alias("category"))


def labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every comment with its sentiment label."""
    return classify_sentiment(current_comments(read_table(spark, data_dir, "raw_comments")), "body")


SUMMARY_COLUMNS = [("very_positive", VERY_POSITIVE), ("positive", POSITIVE), ("neutre", NEUTRE),
                   ("neutral", NEUTRAL), ("negative", NEGATIVE), ("very_negative", VERY_NEGATIVE)]


def post_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, how many of its comments carry each label (a one-pass conditional count,
    not a pivot, so no distinct-value job is needed)."""
    comments = labelled_comments(spark, data_dir).where(F.col("post_id").isNotNull())
    counts = [F.count(F.when(F.col("sentiment") == label, 1)).alias(name) for name, label in SUMMARY_COLUMNS]
    return comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("total"), *counts)


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment sentiment per community category.

    Comments are counted per (post_id, sentiment) first, so the join to posts moves one row
    per post and label instead of one per comment (the megathread collapses to six rows)."""
    per_post = labelled_comments(spark, data_dir).groupBy("post_id", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    posts = current_posts(read_table(spark, data_dir, "raw_posts")).select(F.col("id").alias("post_id"), "community")
    communities = read_table(spark, data_dir, "communities").select(
        F.col("display_name").alias("community"), categorize(F.col("display_name"), F.col("public_description")).alias("category"))
    joined = per_post.join(posts, "post_id").join(communities, "community")
    return joined.groupBy("category", "sentiment").agg(F.sum("n").alias("comments"))


def submitter_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of comments by the post's own author against everyone else's, with shares."""
    counts = labelled_comments(spark, data_dir).groupBy("is_submitter", "sentiment").agg(F.count(F.lit(1)).alias("comments"))
    # At most 3 x 6 rows reach this window.
    total = F.sum("comments").over(Window.partitionBy("is_submitter"))
    return counts.withColumn("share", F.col("comments") / total)


def sampled_sentiment_share(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Share of each sentiment label estimated from a seeded sample of comments.

    A hash of comment id and seed decides, so a rerun takes the same comments however the input is
    split, and the others are dropped in the scan, before versions are chosen and scored.
    """
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)
    comments = current_comments(read_table(spark, data_dir, "raw_comments").where(drawn))
    sample = classify_sentiment(comments, "body")
    counts = sample.groupBy("sentiment").agg(F.count(F.lit(1)).alias("sampled"))
    # At most six label rows reach this window.
    return counts.withColumn("share", F.col("sampled") / F.sum("sampled").over(Window.partitionBy()))



def community_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community with posts: distinct posts, their comments, distinct commenters, mean
    comment score and the shares of positive and negative comments.

    Comment measures are reduced per post first (counts, score sums, label counts, and the
    distinct (post, author) pairs), so the join to posts moves per-post rows, not comments."""
    posts = current_posts(read_table(spark, data_dir, "raw_posts")).where(F.col("community").isNotNull()).select(
        F.col("id").alias("post_id"), "community")
    labelled = labelled_comments(spark, data_dir)
    positive = F.col("sentiment").isin(VERY_POSITIVE, POSITIVE)
    negative = F.col("sentiment").isin(VERY_NEGATIVE, NEGATIVE)
    per_post = labelled.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_s"),
        F.count(F.when(positive, 1)).alias("_pos"), F.count(F.when(negative, 1)).alias("_neg"))
    authors = labelled.where(F.col("author").isNotNull()).select("post_id", "author").distinct()
    commenters = (authors.join(posts, "post_id").select("community", "author").distinct()
                  .groupBy("community").agg(F.count(F.lit(1)).alias("commenters")))
    measures = posts.join(per_post, "post_id", "left").groupBy("community").agg(
        F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("_n"), F.lit(0)).alias("comments"),
        F.sum("_s").alias("_score"), F.coalesce(F.sum("_pos"), F.lit(0)).alias("_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("_neg"))
    report = measures.join(commenters, "community", "left")

    def share(column):
        return F.when(F.col("comments") > 0, F.col(column) / F.col("comments"))

    return report.select("community", "posts", "comments", F.coalesce("commenters", F.lit(0)).alias("commenters"),
                         share("_score").alias("mean_comment_score"), share("_pos").alias("positive_share"),
                         share("_neg").alias("negative_share"))


# Reference SQL (DuckDB) stating what the jobs above return.

COMMENT_LABELS_SQL = f"""
SELECT id, {sentiment_sql('body')} AS sentiment, length(body) > 512 AS truncated FROM raw_comments"""

COMMUNITY_SENTIMENT_COUNTS_SQL = f"""
WITH {LANDED_COMMENTS}
SELECT community, {sentiment_sql('comment_body')} AS sentiment, count(*) AS comments FROM landed GROUP BY ALL"""

DAILY_COMMUNITY_SENTIMENT_SQL = f"""
WITH {LANDED_COMMENTS}
SELECT community, CAST(to_timestamp(floor(created_utc)) AT TIME ZONE 'UTC' AS DATE) AS day,
       {sentiment_sql('comment_body')} AS sentiment, count(*) AS comments
FROM landed GROUP BY ALL"""

POST_SENTIMENT_LABELS_SQL = f"""
WITH {CURRENT_POSTS},
texts AS (SELECT id, community, CASE WHEN title IS NULL AND selftext IS NULL THEN NULL
                                     ELSE concat_ws(' ', title, selftext) END AS text FROM current_posts)
SELECT id, community, {sentiment_sql('text')} AS sentiment FROM texts"""

POST_TOPIC_CATEGORIES_SQL = f"""
WITH {CURRENT_POSTS}
SELECT id, community, {category_sql('title', 'selftext')} AS category FROM current_posts"""

LABELLED = f"""labelled AS (SELECT *, {sentiment_sql('body')} AS sentiment FROM current_comments)"""

POST_SENTIMENT_SUMMARY_SQL = f"""
WITH {CURRENT_COMMENTS}, {LABELLED}
SELECT post_id, count(*) AS total,
  count(*) FILTER (WHERE sentiment = 'très positif') AS very_positive,
  count(*) FILTER (WHERE sentiment = 'positif') AS positive,
  count(*) FILTER (WHERE sentiment = 'neutre') AS neutre,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
  count(*) FILTER (WHERE sentiment = 'négatif') AS negative,
  count(*) FILTER (WHERE sentiment = 'très négatif') AS very_negative
FROM labelled WHERE post_id IS NOT NULL GROUP BY post_id"""

CATEGORY_SENTIMENT_SQL = f"""
WITH {CURRENT_COMMENTS}, {CURRENT_POSTS}, {LABELLED},
cats AS (SELECT display_name, {category_sql('display_name', 'public_description')} AS category FROM communities)
SELECT k.category, l.sentiment, count(*) AS comments
FROM labelled l JOIN current_posts p ON l.post_id = p.id JOIN cats k ON p.community = k.display_name
GROUP BY ALL"""

SUBMITTER_SENTIMENT_SQL = f"""
WITH {CURRENT_COMMENTS}, {LABELLED},
counts AS (SELECT is_submitter, sentiment, count(*) AS comments FROM labelled GROUP BY ALL)
SELECT is_submitter, sentiment, comments, comments / sum(comments) OVER (PARTITION BY is_submitter) AS share FROM counts"""

ENGAGEMENT_REPORT_SQL = f"""
WITH {CURRENT_POSTS}, {CURRENT_COMMENTS}, {LABELLED},
posts AS (SELECT id, community FROM current_posts WHERE community IS NOT NULL),
joined AS (SELECT p.community, p.id, l.id AS cid, l.author, l.score, l.sentiment FROM posts p LEFT JOIN labelled l ON l.post_id = p.id)
SELECT community, count(DISTINCT id) AS posts, count(cid) AS comments, count(DISTINCT author) AS commenters,
       CASE WHEN count(cid) > 0 THEN sum(score) / count(cid) END AS mean_comment_score,
       CASE WHEN count(cid) > 0 THEN count(*) FILTER (WHERE sentiment IN ('très positif', 'positif')) / count(cid) END AS positive_share,
       CASE WHEN count(cid) > 0 THEN count(*) FILTER (WHERE sentiment IN ('très négatif', 'négatif')) / count(cid) END AS negative_share
FROM joined GROUP BY community"""
