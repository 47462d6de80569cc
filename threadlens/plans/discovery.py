"""Discovery jobs: catalogue filters and categories, topic search with fallback, scoring,
ranking, manifests, and community activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.operators import activity as act
from threadlens.operators import discovery as disc
from threadlens.plans.sqlparts import category_sql
from threadlens.session import run_folder
from threadlens.sources.manifests import read_manifest, write_manifests
from threadlens.sources.tables import read_table

#: Activity is measured as of this instant, so results do not drift with the clock.
ACTIVITY_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _catalogue(spark, data_dir):
    return read_table(spark, data_dir, "communities")


def _topics(spark, data_dir):
    return read_table(spark, data_dir, "topics")


def communities_min_subscribers(spark: SparkSession, data_dir: str, minimum: int = disc.MIN_SUBSCRIBERS) -> DataFrame:
    """Communities with at least the search minimum of subscribers."""
    return disc.filter_min_subscribers(_catalogue(spark, data_dir), minimum).select("display_name", "subscribers")


def quality_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-kept communities: a description over 50 characters and over 5000 subscribers."""
    return disc.quality_communities(_catalogue(spark, data_dir)).select(
        "display_name", "subscribers", F.length("public_description").alias("description_length"))


def community_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of six keyword categories for every community."""
    return disc.with_category(_catalogue(spark, data_dir)).select("display_name", "category")


def name_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, community) pairs where the community name contains the topic, ignoring case."""
    topics = _topics(spark, data_dir).select("topic").where(F.col("topic").isNotNull()).distinct()
    return disc.search_by_name(_catalogue(spark, data_dir).select("display_name"), topics).select("topic", "display_name")


def text_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, community) pairs where the community's profile text contains the topic."""
    topics = _topics(spark, data_dir).select("topic").where(F.col("topic").isNotNull()).distinct()
    catalogue = _catalogue(spark, data_dir).select("display_name", "title", "public_description")
    return disc.search_by_text(catalogue, topics).select("topic", "display_name")


def search_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving candidates per topic, from name search or, failing that, text search."""
    return disc.search_with_fallback(_catalogue(spark, data_dir), _topics(spark, data_dir)).select(
        "topic", "display_name", "source")


def topic_community_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every surviving candidate with similarity, popularity, score and category."""
    scored = disc.scored_candidates(_catalogue(spark, data_dir), _topics(spark, data_dir))
    return scored.select("topic", "display_name", "source", "category", "similarity", "popularity", "score",
                         "subscribers", F.col("public_description").alias("description"))


def category_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's scored candidates grouped by category, in score order, before any cut."""
    scored = disc.scored_candidates(_catalogue(spark, data_dir), _topics(spark, data_dir))
    return disc.group_by_category(scored)


def _ranked(spark, data_dir):
    return disc.find_communities(_catalogue(spark, data_dir), _topics(spark, data_dir))


def discover_topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every topic, the best 15 communities per category with their scores."""
    return _ranked(spark, data_dir).select(
        "topic", "source", "category", "rank", "display_name", "similarity", "popularity", "score", "subscribers",
        F.col("public_description").alias("description"))


def names_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and category, the chosen names in rank order."""
    return disc.names_by_category(_ranked(spark, data_dir))


def topic_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the ordered list of chosen community names (``subject``, ``all_communities``)."""
    return disc.flat_community_list(_ranked(spark, data_dir)).select(
        F.col("topic").alias("subject"), "all_communities")


def write_topic_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one JSON manifest per topic, replacing earlier output, and read them back."""
    folder = run_folder(spark, "write_topic_manifests")
    write_manifests(topic_manifests(spark, data_dir), folder)
    return read_manifest(spark, folder)


def _recent(spark, data_dir, as_of=ACTIVITY_AS_OF, n=10):
    return act.recent_posts(act.dated_posts(read_table(spark, data_dir, "raw_posts"), as_of), n)


def community_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of every catalogue community from its newest ten posts."""
    return act.activity_score(_catalogue(spark, data_dir).select("display_name"), _recent(spark, data_dir), ACTIVITY_AS_OF)


def recent_post_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between each of a community's newest ten posts and the next older one."""
    return act.post_gaps(_recent(spark, data_dir)).select("community", "rank", "id", "created_utc", "gap_seconds")


def active_quality_communities(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Well-kept communities ranked by activity within each category, best 15 per category."""
    catalogue = _catalogue(spark, data_dir)
    quality = disc.with_category(disc.quality_communities(catalogue)).select("display_name", "category")
    scores = act.activity_score(quality.select("display_name"), _recent(spark, data_dir), ACTIVITY_AS_OF)
    w = Window.partitionBy("category").orderBy(F.desc("activity"), F.asc("display_name"))
    ranked = quality.join(scores, "display_name").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "display_name", "activity")


# Reference SQL (DuckDB) stating what the jobs above return.

MIN_SUBSCRIBERS_SQL = "SELECT display_name, subscribers FROM communities WHERE subscribers >= 5000"

QUALITY_COMMUNITIES_SQL = """
SELECT display_name, subscribers, CAST(length(public_description) AS INT) AS description_length
FROM communities WHERE length(public_description) > 50 AND subscribers > 5000"""

COMMUNITY_CATEGORIES_SQL = f"SELECT display_name, {category_sql('display_name', 'public_description')} AS category FROM communities"

NAME_SEARCH_SQL = """
SELECT DISTINCT t.topic, c.display_name FROM topics t JOIN communities c
  ON contains(lower(c.display_name), lower(t.topic)) WHERE t.topic IS NOT NULL"""

TEXT_SEARCH_SQL = """
SELECT DISTINCT t.topic, c.display_name FROM topics t JOIN communities c
  ON contains(lower(concat_ws(' ', c.display_name, c.title, c.public_description)), lower(t.topic)) WHERE t.topic IS NOT NULL"""

SCORED_CANDIDATES = f"""t AS (SELECT topic, min(topic_embedding) AS topic_embedding FROM topics WHERE topic IS NOT NULL GROUP BY topic),
pool AS (SELECT * FROM communities WHERE subscribers >= 5000 AND embedding IS NOT NULL),
by_name AS (SELECT t.*, c.*, 'name' AS source FROM t JOIN pool c ON contains(lower(c.display_name), lower(t.topic))
            WHERE t.topic_embedding IS NOT NULL AND len(t.topic_embedding) = len(c.embedding)),
by_text AS (SELECT t.*, c.*, 'text' AS source FROM t JOIN pool c
              ON contains(lower(concat_ws(' ', c.display_name, c.title, c.public_description)), lower(t.topic))
            WHERE t.topic_embedding IS NOT NULL AND len(t.topic_embedding) = len(c.embedding)
              AND t.topic NOT IN (SELECT topic FROM by_name)),
cand AS (SELECT * FROM by_name UNION ALL SELECT * FROM by_text),
vec AS (SELECT *, list_dot_product(CAST(topic_embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) AS _dot,
               sqrt(list_dot_product(CAST(topic_embedding AS DOUBLE[]), CAST(topic_embedding AS DOUBLE[])))
             * sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS _norms FROM cand),
scored AS (SELECT topic, display_name, source, {category_sql('display_name', 'public_description')} AS category,
                  CASE WHEN _norms = 0 THEN 0.0 ELSE _dot / _norms END AS similarity,
                  least(1.0, subscribers / 1000000.0) AS popularity, subscribers, public_description AS description
           FROM vec),
scores AS (SELECT *, 0.7 * similarity + 0.3 * popularity AS score FROM scored),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic, category ORDER BY score DESC, display_name) AS INT) AS rank,
                  min(display_name) OVER (PARTITION BY topic, category) AS category_order FROM scores)"""

SEARCH_WITH_FALLBACK_SQL = f"WITH {SCORED_CANDIDATES} SELECT topic, display_name, source FROM scores"

TOPIC_COMMUNITY_SCORES_SQL = f"""WITH {SCORED_CANDIDATES}
SELECT topic, display_name, source, category, similarity, popularity, score, subscribers, description FROM scores"""

CATEGORY_BUCKETS_SQL = f"""WITH {SCORED_CANDIDATES}
SELECT topic, category, count(*) AS candidates, list(display_name ORDER BY score DESC, display_name) AS names,
       min(display_name) AS first_name FROM scores GROUP BY topic, category"""

DISCOVER_SQL = f"""WITH {SCORED_CANDIDATES}
SELECT topic, source, category, rank, display_name, similarity, popularity, score, subscribers, description
FROM ranked WHERE rank <= 15"""

NAMES_BY_CATEGORY_SQL = f"""WITH {SCORED_CANDIDATES}
SELECT topic, category, list(display_name ORDER BY rank) AS names FROM ranked WHERE rank <= 15 GROUP BY topic, category"""

TOPIC_MANIFESTS_SQL = f"""WITH {SCORED_CANDIDATES}
SELECT topic AS subject, list(display_name ORDER BY category_order, rank) AS all_communities
FROM ranked WHERE rank <= 15 GROUP BY topic"""

RECENT_POSTS = """dated AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_utc DESC, num_comments DESC, score DESC,
      title ASC NULLS FIRST, url ASC NULLS FIRST, author ASC NULLS FIRST, created_utc ASC NULLS FIRST,
      selftext ASC NULLS FIRST, community ASC NULLS FIRST) AS _rn
    FROM raw_posts WHERE id IS NOT NULL AND id <> '' AND created_utc IS NOT NULL AND created_utc <= 1735689600)
  WHERE _rn = 1),
recent AS (SELECT * FROM (SELECT community, id, created_utc,
             CAST(row_number() OVER (PARTITION BY community ORDER BY created_utc DESC, id) AS INT) AS rank
           FROM dated WHERE community IS NOT NULL) WHERE rank <= 10),
stats AS (SELECT community, max(created_utc) AS newest, min(created_utc) AS oldest, count(*) AS n FROM recent GROUP BY community),
activity AS (
  SELECT c.display_name, CAST(coalesce(s.n, 0) AS INT) AS posts_used,
    CASE WHEN s.n IS NULL THEN 0.0 ELSE
      (1 / (1 + (1735689600 - s.newest) / 86400)
       + 1 / (1 + CASE WHEN s.n > 1 THEN (s.newest - s.oldest) / (s.n - 1) / 86400
                       ELSE (1735689600 - s.newest) / 86400 END)) / 2 END AS activity
  FROM communities c LEFT JOIN stats s ON s.community = c.display_name)"""

ACTIVITY_SCORES_SQL = f"WITH {RECENT_POSTS} SELECT display_name, posts_used, activity FROM activity"

RECENT_POST_GAPS_SQL = f"""WITH {RECENT_POSTS}
SELECT community, rank, id, created_utc,
       created_utc - lead(created_utc) OVER (PARTITION BY community ORDER BY rank) AS gap_seconds FROM recent"""

ACTIVE_QUALITY_SQL = f"""WITH {RECENT_POSTS},
quality AS (SELECT display_name, {category_sql('display_name', 'public_description')} AS category FROM communities
            WHERE length(public_description) > 50 AND subscribers > 5000),
ranked AS (SELECT q.category, CAST(row_number() OVER (PARTITION BY q.category ORDER BY a.activity DESC, q.display_name) AS INT) AS rank,
                  q.display_name, a.activity FROM quality q JOIN activity a ON a.display_name = q.display_name)
SELECT * FROM ranked WHERE rank <= 15"""
