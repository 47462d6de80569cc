"""Rules that hold only on rows a clean table lacks: shared ids, values that cannot be cast, repeated topics."""

import glob
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.operators.discovery import scored_candidates, search_with_fallback
from threadlens.operators.inference import embed_text, hashing_encoder
from threadlens.operators.threads import threads_for_posts
from threadlens.plans import sentiment_reports
from threadlens.schemas import TABLES, THREAD
from threadlens.sources.manifests import require_lists
from threadlens.sources.tables import read_table
from threadlens.sources.threads import read_thread_files, write_thread_files


def test_a_comment_id_under_two_posts_stays_in_both_threads(spark):
    posts = spark.createDataFrame([{"id": i, "score": 1, "num_comments": 1} for i in ("p1", "p2")], TABLES["raw_posts"])
    comments = spark.createDataFrame([{"id": "c", "post_id": p, "body": "made up", "score": s} for p, s in (("p1", 1), ("p2", 5), ("p2", 4))], TABLES["raw_comments"])
    found = {r["id"]: [c["score"] for c in r["comments"]] for r in threads_for_posts(posts, comments).collect()}
    assert found == {"p1": [1], "p2": [5]}


def test_each_encoder_gives_its_own_vectors(spark):
    def loader(size):
        return lambda: lambda texts: np.ones((len(texts), size), np.float32)

    df = spark.createDataFrame([("a",)], "text string")
    assert [len(embed_text(df, "text", loader(n)).first()["embedding"]) for n in (2, 3, 4, 5)] == [2, 3, 4, 5]


def test_a_topic_with_two_vectors_returns_each_community_once(spark, sf001):
    communities = read_table(spark, sf001, "communities")
    name = communities.where("subscribers > 5000 and size(embedding) = 64").first()["display_name"]
    topics = spark.createDataFrame([(name, [1.0] * 64), (name, [0.5] * 64)], "topic string, topic_embedding array<float>")
    found = search_with_fallback(communities, topics)
    assert found.count() == found.select("topic", "display_name").distinct().count() > 0


@pytest.mark.parametrize("fraction", [0.3])
def test_the_sample_does_not_depend_on_partitions(spark, sf001, fraction, monkeypatch):
    first = sorted(map(tuple, sentiment_reports.sampled_sentiment_share(spark, sf001, fraction).collect()))
    monkeypatch.setattr(sentiment_reports, "read_table", lambda *a: read_table(*a).repartition(7, F.rand()))
    assert sorted(map(tuple, sentiment_reports.sampled_sentiment_share(spark, sf001, fraction).collect())) == first


def test_scores_can_start_from_texts(spark, sf001):
    communities = read_table(spark, sf001, "communities").drop("embedding")
    name = communities.where("subscribers > 5000").first()["display_name"]
    topics = spark.createDataFrame([(name,)], "topic string")
    found = scored_candidates(communities, topics, encoder_loader=hashing_encoder()).collect()
    assert name in {r["display_name"] for r in found} and all(-1.001 <= r["similarity"] <= 1.001 for r in found)


def test_strict_reading_fails_on_a_missing_list(spark):
    manifests = spark.createDataFrame([("made up", None)], "subject string, all_communities array<string>")
    with pytest.raises(Exception, match="manifest without a community list"):
        require_lists(manifests).collect()


def test_files_of_ids_that_readers_would_skip(spark, scratch):
    ids = ["_x", ".y", "ok", "%5Fx", "a_b"]
    write_thread_files(spark.createDataFrame([{"id": i} for i in ids], THREAD), scratch).count()
    assert sorted(r["id"] for r in read_thread_files(spark, scratch).collect()) == sorted(ids)
