"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes the documents its predecessor kept and returns those that go on; the last returns
the place of each piece of a document in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import exact_dedup, near_duplicates, packing, pii, quality
from threadlens.llm.jobs import QUALITY_THRESHOLD, tokenizer_file
from threadlens.llm.tables import read_documents, stored


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly of low quality."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return quality.keep_good(docs, quality.learn(docs, labels), QUALITY_THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the longest of the texts that are equal but for white space."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; where characters are counted, count them anew."""
    clean = pii.redact(docs, pii.fit_span_model(spark))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in as few 2048-token sequences as possible."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near-duplicate join", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
