"""Discovery: from topics to the communities relevant to each.

Search (name, then a broader profile-text fallback), filter by size, score by embedding
similarity and popularity, categorise, and rank within each category. Many topics run in one
plan; the fallback search runs only for topics the name search left without a usable result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.categories import categorize
from threadlens.functions.text import profile_text
from threadlens.functions.vectors import (cosine_from_norms, cosine_similarity, popularity_score, relevance_score,
                                         vector_norm)
from threadlens.operators.inference import embed_text
from threadlens.operators.joins import broadcast_if_bounded
from threadlens.operators.textsearch import contains_join
from threadlens.session import ensure_checkpoint_dir

MIN_SUBSCRIBERS = 5000
TOP_K = 15
SOURCE_NAME = "name"
SOURCE_TEXT = "text"


def distinct_topics(topics: DataFrame) -> DataFrame:
    """Topic rows with repeated identical rows counted once; a null topic is dropped."""
    return topics.where(F.col("topic").isNotNull()).dropDuplicates()


def filter_min_subscribers(communities: DataFrame, minimum: int = MIN_SUBSCRIBERS) -> DataFrame:
    """Communities with at least ``minimum`` subscribers (a null count fails)."""
    return communities.where(F.col("subscribers") >= minimum)


def quality_communities(communities: DataFrame, min_description: int = 50, min_subscribers: int = 5000) -> DataFrame:
    """Communities that look well kept: a description of more than ``min_description`` code
    points (as stored, nothing trimmed) and strictly more than ``min_subscribers`` subscribers."""
    return communities.where((F.length("public_description") > min_description) & (F.col("subscribers") > min_subscribers))


def with_category(communities: DataFrame) -> DataFrame:
    return communities.withColumn("category", categorize(F.col("display_name"), F.col("public_description")))


def search_by_name(communities: DataFrame, topics: DataFrame) -> DataFrame:
    """(topic row, community row) pairs where the community name contains the topic, ignoring case."""
    return contains_join(communities, F.col("display_name"), topics, F.col("topic"))


def search_by_text(communities: DataFrame, topics: DataFrame) -> DataFrame:
    """Pairs where the profile text (name, title, description joined by spaces, nulls left out)
    contains the topic, ignoring case."""
    text = profile_text(F.col("display_name"), F.col("title"), F.col("public_description"))
    return contains_join(communities, text, topics, F.col("topic"))


def scoreable(candidates: DataFrame, minimum: int = MIN_SUBSCRIBERS) -> DataFrame:
    """Candidates that survive: enough subscribers, and both vectors present with equal length."""
    return candidates.where((F.col("subscribers") >= minimum) & F.col("topic_embedding").isNotNull()
                            & F.col("embedding").isNotNull()
                            & (F.size("topic_embedding") == F.size("embedding")))


def search_with_fallback(communities: DataFrame, topics: DataFrame, minimum: int = MIN_SUBSCRIBERS) -> DataFrame:
    """Surviving candidates per topic with their ``source``: the name-search survivors when a
    topic has any, otherwise the text-search survivors. The two never mix within a topic.

    A first search over names alone, without vectors or descriptions, lists the topics that have such a
    survivor. The search over profile texts then finds all candidates: the text starts with the name, so
    for listed topics it keeps the hits whose name contains the topic. A topic listed with several vectors
    counts once, with the least of them.
    """
    ensure_checkpoint_dir(communities.sparkSession)
    topics = distinct_topics(topics).groupBy("topic").agg(F.min("topic_embedding").alias("topic_embedding"))
    pool = filter_min_subscribers(communities, minimum)
    named_hits = search_by_name(pool.select("display_name", F.size("embedding").alias("_dim")),
                                topics.select("topic", F.size("topic_embedding").alias("_topic_dim")))
    named = (named_hits.where((F.col("_dim") >= 0) & (F.col("_dim") == F.col("_topic_dim")))
             .select("topic", F.lit(True).alias("_named")).distinct().checkpoint())
    flags, _ = broadcast_if_bounded(named)
    hits = scoreable(search_by_text(pool.withColumn("_cnorm", vector_norm(F.col("embedding"))),
                                    topics.withColumn("_tnorm", vector_norm(F.col("topic_embedding")))), minimum)
    by_name = F.lower("display_name").contains(F.lower("topic"))
    chosen = hits.join(flags, "topic", "left").where(F.col("_named").isNull() | by_name)
    source = F.when(F.col("_named"), F.lit(SOURCE_NAME)).otherwise(F.lit(SOURCE_TEXT))
    return chosen.withColumn("source", source).drop("_named")


def score_communities(candidates: DataFrame) -> DataFrame:
    """Similarity, popularity, relevance score and category for each topic-community candidate.

    Candidates that cannot be scored (a missing vector or unequal lengths) are dropped first by
    a cheap test, so no vector arithmetic is spent on them. Norms computed before pairing
    (``_tnorm``, ``_cnorm``) are used when present."""
    usable = candidates.where(F.col("topic_embedding").isNotNull() & F.col("embedding").isNotNull()
                              & (F.size("topic_embedding") == F.size("embedding")))
    if "_tnorm" in candidates.columns and "_cnorm" in candidates.columns:
        similarity = cosine_from_norms(F.col("topic_embedding"), F.col("embedding"), F.col("_tnorm"), F.col("_cnorm"))
    else:
        similarity = cosine_similarity(F.col("topic_embedding"), F.col("embedding"))
    popularity = popularity_score(F.col("subscribers"))
    scored = usable.select(
        *[c for c in usable.columns if c not in ("_tnorm", "_cnorm")], similarity.alias("similarity"),
        popularity.alias("popularity"), categorize(F.col("display_name"), F.col("public_description")).alias("category"))
    return scored.withColumn("score", relevance_score(F.col("similarity"), F.col("popularity")))


def with_vectors(communities: DataFrame, topics: DataFrame, encoder_loader: Callable) -> tuple[DataFrame, DataFrame]:
    """Both tables with vectors computed from their texts (profile text and topic) by one encoder
    (see ``operators.inference``), in place of any that they hold. Both are stored, since the search reads them
    more than once."""
    ensure_checkpoint_dir(communities.sparkSession)
    profiles = communities.withColumn("_profile", profile_text(F.col("display_name"), F.col("title"), F.col("public_description")))
    return (embed_text(profiles, "_profile", encoder_loader, double=True).drop("_profile").checkpoint(),
            embed_text(topics.select("topic").distinct(), "topic", encoder_loader, out_col="topic_embedding", double=True).checkpoint())


def scored_candidates(communities: DataFrame, topics: DataFrame, minimum: int = MIN_SUBSCRIBERS,
                      encoder_loader: Callable | None = None) -> DataFrame:
    """Search and score in one go, over stored vectors or, given an encoder, over vectors of the texts."""
    if encoder_loader:
        communities, topics = with_vectors(filter_min_subscribers(communities, minimum), topics, encoder_loader)
    return score_communities(search_with_fallback(communities, topics, minimum))


def rank_within_category(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Best ``k`` per (topic, category) by score descending, then name ascending, with their rank,
    and ``category_order``: the smallest name among all of the category's candidates, taken
    before the cut. The rank is a group limit (partial top-k before the shuffle) and the order a
    partial aggregate, so a topic matching most of the catalogue never lands in one task."""
    group = Window.partitionBy("topic", "category")
    ranked = (scored.withColumn("rank", F.row_number().over(group.orderBy(F.desc("score"), F.asc("display_name"))))
              .where(F.col("rank") <= k))
    orders = scored.groupBy("topic", "category").agg(F.min("display_name").alias("category_order"))
    return ranked.join(orders, ["topic", "category"])


def find_communities(communities: DataFrame, topics: DataFrame, minimum: int = MIN_SUBSCRIBERS, k: int = TOP_K,
                     encoder_loader: Callable | None = None) -> DataFrame:
    """The whole discovery stage, over stored vectors or those of an encoder. The scored candidates are stored
    once, without vectors, since ranking reads them twice."""
    scored = scored_candidates(communities, topics, minimum, encoder_loader).drop("embedding", "topic_embedding")
    return rank_within_category(scored.checkpoint(), k)


def group_by_category(scored: DataFrame) -> DataFrame:
    """Scored candidates bucketed by (topic, category): count, names in score order and the
    smallest name (which fixes the category's place in the topic)."""
    packed = F.struct(F.negative("score").alias("_s"), F.col("display_name").alias("_n"))
    return scored.groupBy("topic", "category").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["_n"]).alias("names"),
        F.min("display_name").alias("first_name"))


def names_by_category(ranked: DataFrame) -> DataFrame:
    """Names only, in rank order, per (topic, category) of the ranked result (at most k each)."""
    packed = F.struct(F.col("rank").alias("_r"), F.col("display_name").alias("_n"))
    return ranked.groupBy("topic", "category").agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["_n"]).alias("names"))


def flat_community_list(ranked: DataFrame) -> DataFrame:
    """One ordered list per topic: category by category (by ``category_order``), then by rank."""
    packed = F.struct(F.col("category_order").alias("_o"), F.col("category").alias("_c"),
                      F.col("rank").alias("_r"), F.col("display_name").alias("_n"))
    return ranked.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["_n"]).alias("all_communities"))
