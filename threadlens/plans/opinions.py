"""Jobs on what people discuss, how they feel about it, and who is heard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.sentiment import NEGATIVE, POSITIVE, VERY_NEGATIVE, VERY_POSITIVE, lexicon_sentiment
from threadlens.operators.dedupe import current_comments, current_posts
from threadlens.operators.influence import reply_influence
from threadlens.operators.textsearch import mentions_join
from threadlens.operators.topics import discussion_topics
from threadlens.plans.engagement import reply_interactions
from threadlens.session import run_folder
from threadlens.sources.tables import read_table


def influential_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How influential each commenter is, by who replies to them."""
    return reply_influence(reply_interactions(spark, data_dir)).select("author", "influence", "replies_received")


def discover_discussion_topics(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """One of twenty topics for every post, from its title and body; each topic's heaviest words are written beside the run."""
    posts = current_posts(read_table(spark, data_dir, "raw_posts"))
    topics, words = discussion_topics(posts.select("id", F.concat_ws(" ", "title", "selftext").alias("text")), seed=seed)
    words.write.parquet(run_folder(spark, "discover_discussion_topics") + "/words")
    return topics


def week_of(epoch_seconds) -> F.Column:
    """The Monday (UTC) of the week; 1970-01-01 was a Thursday."""
    day = F.floor(epoch_seconds / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day - F.pmod(day + 3, F.lit(7)))


def topic_opinion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and week, how many comments mention the topic, how they feel, and the change from the week before."""
    topics = read_table(spark, data_dir, "topics").select("topic").distinct()
    comments = current_comments(read_table(spark, data_dir, "raw_comments"))
    named = mentions_join(comments.select("body", "created_utc"), F.col("body"), topics, F.col("topic"))
    labelled = named.select("topic", week_of(F.col("created_utc")).alias("week"), lexicon_sentiment(F.col("body")).alias("sentiment"))
    weeks = labelled.groupBy("topic", "week").agg(
        F.count("*").alias("mentions"), F.count_if(F.col("sentiment").isin(POSITIVE, VERY_POSITIVE)).alias("positive"),
        F.count_if(F.col("sentiment").isin(NEGATIVE, VERY_NEGATIVE)).alias("negative"))
    judged = weeks.withColumn("balance", (F.col("positive") - F.col("negative")) / F.col("mentions"))
    last = Window.partitionBy("topic").orderBy("week")
    follows = F.lag("week").over(last) == F.date_sub("week", 7)
    return judged.withColumn("change", F.when(follows, F.col("balance") - F.lag("balance").over(last)))
