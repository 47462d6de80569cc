"""Physical plans have the shape the jobs rely on at scale."""

from pyspark.sql import functions as F

from threadlens.operators import discovery as disc
from threadlens.operators.inference import ModelScorer, lexicon_classifier
from threadlens.operators.sentiment import classify_sentiment
from threadlens.plans import sentiment_reports
from threadlens.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_sentiment_has_no_python(spark, sf001):
    text = plan(sentiment_reports.comment_sentiment_labels(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_model_scorer_runs_inference_once(spark, sf001):
    comments = read_table(spark, sf001, "raw_comments")
    labelled = classify_sentiment(comments, "body", ModelScorer(lexicon_classifier(), "lexicon"))
    text = plan(labelled.where(F.col("sentiment") != "neutral"))
    assert text.count("ArrowEvalPython") == 1


def test_topic_search_is_not_a_cartesian_product(spark, sf001):
    text = plan(disc.search_with_fallback(read_table(spark, sf001, "communities"), read_table(spark, sf001, "topics")))
    assert "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text and "Contains(_text" in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = read_table(spark, sf001, "raw_posts").where(F.col("community") == "x").select("id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(community), EqualTo(community,x)]" in text
    assert "ReadSchema: struct<id:string,community:string>" in text
