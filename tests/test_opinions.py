"""Influence against a dense solver, topics against their stated bounds, mentions against a plain search, and merges into buckets."""

import datetime as dt
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from threadlens.operators.dedupe import current_comments, current_posts, post_version_order
from threadlens.operators.influence import reply_influence
from threadlens.operators.merge import merge_by_key, merge_into_buckets, read_buckets
from threadlens.operators.textsearch import mentions_join
from threadlens.operators.topics import discussion_topics, word_vectors, word_weights
from threadlens.plans import opinions, sentiment_reports
from threadlens.sources.tables import read_table


def test_influence_equals_the_dense_solution(spark):
    """A made-up graph with a ring, hubs, people who never reply and self-replies."""
    draw = random.Random(3)
    replies = Counter((f"a{draw.randrange(40)}", f"a{int(40 * draw.random() ** 3)}") for _ in range(150))
    replies |= Counter({(f"r{i}", f"r{(i + 1) % 7}"): 3 for i in range(7)}) | Counter({("only self", "only self"): 2, ("a1", "idle"): 5})
    got = {r["author"]: r for r in reply_influence(spark.createDataFrame([(*pair, n) for pair, n in replies.items()], "from_author string, to_author string, replies long")).collect()}
    edges = {pair: n for pair, n in replies.items() if pair[0] != pair[1]}
    names = sorted({name for pair in edges for name in pair})
    moves = np.zeros((len(names), len(names)))
    for (giver, taker), n in edges.items():
        moves[names.index(taker), names.index(giver)] = n
    sent = moves.sum(0)
    moves = np.where(sent > 0, moves / np.maximum(sent, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    assert set(got) == set(names) and abs(sum(r["influence"] for r in got.values()) - 1) < 1e-9
    assert all(abs(got[name]["influence"] / value - 1) < 0.001 for name, value in zip(names, exact, strict=True))
    assert all(got[name]["replies_received"] == sum(n for (_, taker), n in edges.items() if taker == name) for name in names)
    assert reply_influence(spark.createDataFrame([], "from_author string, to_author string, replies long")).count() == 0


def test_topics_keep_their_bounds(spark, sf01):
    posts = current_posts(read_table(spark, sf01, "raw_posts")).select("id", F.concat_ws(" ", "title", "selftext").alias("text"))
    found, words = discussion_topics(posts)
    topic = {r["id"]: r["topic"] for r in found.collect()}
    said = {r["id"]: Counter(re.findall(r"[^\W\d_]+", r["text"].lower())) for r in posts.collect()}
    held = Counter(word for counts in said.values() for word in counts)
    place = {word: i for i, word in enumerate(held)}
    ids = sorted(said)
    rows = np.zeros((len(ids), len(place)))
    for row, post in zip(rows, ids, strict=True):
        for word, n in said[post].items():
            row[place[word]] = n * math.log(len(ids) / held[word])
    sizes = np.linalg.norm(rows, axis=1)
    assert set(topic) == set(ids) and all((topic[post] is None) == (size == 0) for post, size in zip(ids, sizes, strict=True))
    rows, own = rows[sizes > 0] / sizes[sizes > 0, None], np.array([topic[post] for post in ids if topic[post]]) - 1
    assert set(own) == set(range(20))
    centres = np.array([rows[own == k].mean(0) for k in range(20)])
    far = ((rows[:, None] - centres[None]) ** 2).sum(2) if len(rows) < 200 else (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)
    mine = far[np.arange(len(rows)), own]
    assert (far.min(1) < mine - 1e-9).mean() <= 0.05
    assert mine.sum() <= 0.97 * ((rows - rows.mean(0)) ** 2).sum()
    top = defaultdict(list)
    for r in words.orderBy("topic", "rank").collect():
        top[r["topic"] - 1].append(r["weight"])
    assert all(np.allclose(sorted(centres[k], reverse=True)[:len(top[k])], top[k]) for k in range(20))
    again, _ = discussion_topics(posts)
    assert {r["id"]: r["topic"] for r in again.collect()} == topic


def plain_mention(text, topic):
    return bool(re.search(r"(?<![^\W_])" + re.escape(topic.strip().lower()) + r"(?![^\W_])", text.lower()))


def test_mentions_are_words_of_their_own(spark, monkeypatch):
    texts = ["Art!", "start", "art_work art", "ARTS", "modern  art", "é-art", "éart", "c++ and C++11", "", None, "a\\Eb", "ÉLECTRO 7", "electro", "art art art"]
    topics = [" Art ", "c++", "électro", "  ", "", None, "a\\Eb", "modern art", "7"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    want = Counter((n, topic) for n, text in enumerate(texts) for topic in topics if text and topic and topic.strip() and plain_mention(text, topic))
    for most in (4096, 1):  # tested one by one, and through the index
        monkeypatch.setattr(mentions_join.__globals__["contains_join"], "__defaults__", (3, most))
        found = mentions_join(rows, F.col("text"), spark.createDataFrame([(t,) for t in topics], "topic string"), F.col("topic"))
        assert Counter((r["n"], r["topic"]) for r in found.collect()) == want and len(want) > 6


def test_topic_trend_equals_a_plain_count(spark, sf001):
    topics = {r["topic"] for r in read_table(spark, sf001, "topics").collect()}
    labelled = current_comments(read_table(spark, sf001, "raw_comments")).select("body", "created_utc", sentiment_reports.lexicon_sentiment(F.col("body")).alias("label")).collect()
    weeks: dict = defaultdict(lambda: [0, 0, 0])
    for r in labelled:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=int(r["created_utc"] // 86400))
        for topic in topics:
            if r["body"] and topic.strip() and plain_mention(r["body"], topic):
                week = weeks[topic, day - dt.timedelta(days=day.weekday())]
                week[0] += 1
                week[1] += r["label"] in ("positif", "très positif")
                week[2] += r["label"] in ("négatif", "très négatif")
    balance = {key: (week[1] - week[2]) / week[0] for key, week in weeks.items()}
    want = {(topic, week, *weeks[topic, week], balance[topic, week],
             balance[topic, week] - balance[topic, week - dt.timedelta(7)] if (topic, week - dt.timedelta(7)) in balance else None) for topic, week in weeks}
    got = opinions.topic_opinion_trend(spark, sf001)
    assert got.columns == ["topic", "week", "mentions", "positive", "negative", "balance", "change"]
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_merges_rewrite_only_the_buckets_they_touch(spark, scratch, sf001):
    raw = read_table(spark, sf001, "raw_posts").where("id is not null and id <> ''")
    table, order = os.path.join(scratch, "posts"), post_version_order()
    assert read_buckets(spark, table) is None

    def files():
        return {path for path in read_buckets(spark, table).inputFiles()}

    merge_into_buckets(raw.where("score % 2 = 0"), table, ["id"], order, 16)
    merge_into_buckets(raw.where("score % 2 <> 0 or score is null"), table, ["id"], order, 16)
    want = sorted(map(str, merge_by_key(None, raw, ["id"], order).collect()))
    assert sorted(map(str, read_buckets(spark, table).drop("_bucket").select(raw.columns).collect())) == want
    before, one = files(), raw.limit(1).cache()
    merge_into_buckets(one, table, ["id"], order, 16)
    assert len(before - files()) == 1 and sorted(map(str, read_buckets(spark, table).select(raw.columns).collect())) == want
    merge_into_buckets(one.withColumn("num_comments", F.lit(10**9).cast("long")), table, ["id"], order, 16)
    assert read_buckets(spark, table).where("num_comments = 1000000000").count() == 1 and read_buckets(spark, table).count() == len(want)


def test_topic_vectors_are_as_long_as_the_words_need(spark):
    said = spark.createDataFrame([("a", ["red", "red", "sea"]), ("b", ["blue", "sea"]), ("c", ["sea"])], "id string, words array<string>")
    vectors = {r["id"]: r["features"] for r in word_vectors(said, word_weights(said)).collect()}
    assert {v.size for v in vectors.values()} == {2} and sorted(vectors["a"].toArray()) == [0.0, 1.0]


def test_texts_are_lower_cased_once_and_not_for_each_pattern(spark):
    texts, patterns = spark.createDataFrame([("Art",)], "text string"), spark.createDataFrame([("art",)], "topic string")
    plan = mentions_join(texts, F.col("text"), patterns, F.col("topic"))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "NestedLoopJoin" in line]
    assert joins and not any("lower(" in line for line in joins)
