"""Model-backed jobs: sentiment labels, community profile embeddings, and discovery from text alone.

Models come from ONNX files that session settings name, or else from the folder's ``text_model`` table, which
holds a small attention model. ``embed_community_profiles`` falls back to a hashing encoder instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import profile_text
from threadlens.operators.attention import attention_classifier, attention_encoder
from threadlens.operators.discovery import find_communities
from threadlens.operators.inference import ModelScorer, embed_text, hashing_encoder, onnx_text_classifier, onnx_text_encoder
from threadlens.operators.sentiment import classify_sentiment
from threadlens.sources.tables import read_table

SENTIMENT_MODEL = "threadlens.sentiment.model"
SENTIMENT_TOKENIZER = "threadlens.sentiment.tokenizer"
ENCODER_MODEL = "threadlens.encoder.model"
ENCODER_TOKENIZER = "threadlens.encoder.tokenizer"


def text_model(spark: SparkSession, data_dir: str) -> dict:
    """Name and weights of the stored attention model: one row, as large as the model's vocabulary."""
    return read_table(spark, data_dir, "text_model").first().asDict()


def sentiment_scorer(spark: SparkSession, data_dir: str) -> tuple[ModelScorer, str]:
    """The scorer and the name of its model."""
    model = spark.conf.get(SENTIMENT_MODEL, None)
    if model:
        return ModelScorer(onnx_text_classifier(model, spark.conf.get(SENTIMENT_TOKENIZER)), name=model), model
    weights = text_model(spark, data_dir)
    return ModelScorer(attention_classifier(weights), name=weights["model"]), weights["model"]


def model_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with one of six labels by a trained model, loaded once per worker.

    Comments without any word that the model knows are ``neutre``. Inference runs in the scan's own tasks, so no
    comment body is shuffled."""
    scorer, name = sentiment_scorer(spark, data_dir)
    comments = read_table(spark, data_dir, "raw_comments").select("id", "post_id", "body")
    return classify_sentiment(comments, "body", scorer=scorer).select("id", "post_id", "sentiment", F.lit(name).alias("model"))


def discover_communities_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best communities per topic and category, by vectors that the stored model gives topics and profiles."""
    ranked = find_communities(read_table(spark, data_dir, "communities"), read_table(spark, data_dir, "topics"),
                              encoder_loader=attention_encoder(text_model(spark, data_dir)))
    return ranked.select("topic", "source", "category", "rank", "display_name", "similarity", "popularity", "score", "subscribers",
                         F.col("public_description").alias("description"))


def embed_community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentence vector for every community from its profile text (name, title, description)."""
    model = spark.conf.get(ENCODER_MODEL, None)
    loader = onnx_text_encoder(model, spark.conf.get(ENCODER_TOKENIZER)) if model else hashing_encoder()
    catalogue = read_table(spark, data_dir, "communities").select(
        "display_name", profile_text(F.col("display_name"), F.col("title"), F.col("public_description")).alias("profile"))
    return embed_text(catalogue, "profile", loader, out_col="profile_embedding").select("display_name", "profile_embedding")
