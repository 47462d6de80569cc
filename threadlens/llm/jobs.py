"""The corpus operators applied to the tables of a folder, with production settings.

Each job reads whole tables and returns one row per document (or per piece of one), with digests
in place of long values such as token ids, so results stay small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import byte_bpe, compression, exact_dedup, line_dedup, near_duplicates, packing, pii, quality, repeats, sharding
from threadlens.llm.tables import read_documents

SHARDS = 40
#: A document scoring less is judged to be of low quality.
QUALITY_THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in as few 2048-token sequences as possible."""
    pieces = packing.token_pieces(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's token ids, and of the bytes they decode to."""
    return byte_bpe.token_digests(read_documents(spark, data_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 40 shards of near equal bytes; equal texts stay together."""
    placed = sharding.shard_documents(read_documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def held_out() -> Column:
    """The fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, judged by its nearest labelled neighbours."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    space = quality.learn(docs, labels.where(~held_out()))
    return (quality.score_quality(docs, space)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and compression verdicts of every document."""
    return compression.quality_rules(read_documents(spark, data_dir))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its equal texts stays."""
    return exact_dedup.duplicate_classes(read_documents(spark, data_dir)).drop("content_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and offsets of personal data in every document."""
    found = pii.find_personal_data(read_documents(spark, data_dir).select("doc_id", "text"), pii.fit_span_model(spark))

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, _, _ in pii.STRICT]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur twice or more."""
    return (repeats.remove_repeats(read_documents(spark, data_dir), 200)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, data_dir)).drop("component", "text_key")


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when lines of five or more documents stay in the last one only."""
    return (line_dedup.drop_common_lines(read_documents(spark, data_dir))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
