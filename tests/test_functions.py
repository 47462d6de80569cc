"""Column functions: boundary cases of the sentiment, category, vector and time rules."""

import math

import pytest
from pyspark.sql import functions as F

from threadlens.functions import (categorize, cosine_similarity, epoch_to_timestamp, lexicon_sentiment,
                                  popularity_score, relevance_score, sentiment_bucket, truncate_text, utc_day,
                                  utc_hour, was_truncated)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("label,score,expected", [
    ("POSITIVE", 0.8, "positif"), ("POSITIVE", 0.81, "très positif"),
    ("NEGATIVE", 0.8, "négatif"), ("NEGATIVE", 0.81, "très négatif"),
    ("OTHER", 0.99, "neutre"), (None, 0.99, "neutre"), ("POSITIVE", float("nan"), "neutre"),
])
def test_sentiment_bucket_thresholds(spark, label, score, expected):
    got = one(spark, sentiment_bucket(F.col("t"), F.col("l"), F.col("s")), "t string, l string, s double", ("text", label, score))
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    (None, "neutral"), ("", "neutral"), ("   ", "neutre"), ("[deleted]", "neutre"),
    ("superb", "très positif"), ("good", "positif"), ("bad", "négatif"), ("awful", "très négatif"),
    ("GOOD Good gOOd", "très positif"), ("goods are goodness", "neutre"), ("good bad", "neutre"),
    ("café good", "positif"), ("x_good_y", "positif"), ("good1", "positif"), ("ébad", "négatif"),
    ("superb awful bad", "négatif"),
])
def test_lexicon_sentiment(spark, text, expected):
    assert one(spark, lexicon_sentiment(F.col("t")), "t string", (text,)) == expected


def test_truncation_counts_code_points(spark):
    emoji = "😀" * 600
    assert one(spark, F.length(truncate_text(F.col("t"))), "t string", (emoji,)) == 512
    assert one(spark, was_truncated(F.col("t")), "t string", (emoji,)) is True
    # A sentiment word past the cut is ignored; one inside it counts.
    assert one(spark, lexicon_sentiment(F.col("t")), "t string", ("😀" * 512 + " superb",)) == "neutre"
    assert one(spark, lexicon_sentiment(F.col("t")), "t string", ("😀" * 500 + " superb",)) == "très positif"


@pytest.mark.parametrize("name,desc,expected", [
    ("smartphones", None, "art"), ("WorldNews", "funny headlines", "memes"), ("coffee", "beans", "general"),
    ("explore", "", "discussions"), ("CLIPS", None, "media"), ("x", "OFFICIAL notes", "news"),
])
def test_categories(spark, name, desc, expected):
    assert one(spark, categorize(F.col("n"), F.col("d")), "n string, d string", (name, desc)) == expected


def test_relevance_examples(spark):
    df = spark.createDataFrame([(0.5, 250000), (0.5, 3000000), (0.5, None)], "s double, n bigint")
    got = [r["v"] for r in df.select(relevance_score(F.col("s"), popularity_score(F.col("n"))).alias("v")).collect()]
    assert got[0] == pytest.approx(0.425) and got[1] == pytest.approx(0.65) and got[2] is None


def test_cosine_cases(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([1.0, 1.0], [2.0, 2.0]), ([0.0, 0.0], [1.0, 2.0]),
                                ([1.0], [1.0, 2.0]), (None, [1.0]), ([1.0, 0.0], [-1.0, 0.0])],
                               "a array<float>, b array<float>")
    got = [r["v"] for r in df.select(cosine_similarity(F.col("a"), F.col("b")).alias("v")).collect()]
    assert got[0] == 0.0 and got[1] == pytest.approx(1.0) and got[2] == 0.0
    assert got[3] is None and got[4] is None and got[5] == pytest.approx(-1.0)


def test_time_conversions(spark):
    df = spark.createDataFrame([(1732000063.9,), (None,), (-1.5,)], "t double")
    rows = df.select(F.unix_seconds(epoch_to_timestamp(F.col("t"))).alias("s"), utc_day(F.col("t")).alias("d"),
                     F.unix_seconds(utc_hour(F.col("t"))).alias("h")).collect()
    assert rows[0]["s"] == 1732000063 and str(rows[0]["d"]) == "2024-11-19" and rows[0]["h"] == 1731999600
    assert rows[1]["s"] is None
    assert rows[2]["s"] == -2 and str(rows[2]["d"]) == "1969-12-31"
    assert math.isclose(rows[0]["h"] % 3600, 0)
