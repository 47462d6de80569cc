"""Exact deduplication: group by a 128-bit content hash, compare the bytes inside the groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.tables import stored


def without_spaces(text: Column) -> Column:
    """``text`` without ASCII white space (space and 0x09-0x0D); null becomes ''."""
    return F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit(" ")), r"[\x09-\x0D]+", "")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the class of equal texts it belongs to.

    Texts are equal when they are identical without ASCII white space. The row with the most
    code points in its original text stays, then the smallest ``doc_id``, then the first row
    stored. Only ``doc_id`` and ``text`` are read.

    * null text counts as empty; all empty texts are equal.
    * a null ``doc_id`` stays only when no row of its length has an id.
    * repeated rows are copies like any others: ``kept`` is true for exactly one of them.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, content_hash``.

    Rows with a hash of their own are finished after one aggregation over narrow rows. Of the
    others, every text is compared with one text of its hash; a text that differs although the
    hash agrees forms a class of its own.
    """
    text = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       without_spaces(F.col("text")).alias("content"))
    text = text.withColumns({"content_hash": F.unhex(F.md5("content")), "text_sha256": F.sha2("content", 256)})
    listed = stored(text.drop("content"), "exact-dedup")
    repeated = (listed.groupBy("content_hash").agg(F.count("*").alias("n")).where("n > 1").select("content_hash"))
    members = text.join(repeated, "content_hash")
    models = members.groupBy("content_hash").agg(F.min("content").alias("model"))
    # '' for a text equal to its group's model text, else the text itself behind a mark
    variant = F.when(F.col("content") == F.col("model"), "").otherwise(F.concat(F.lit("="), "content"))
    compared = stored(members.join(models, "content_hash").withColumn("variant", variant)
                      .drop("content", "model").withColumn("row", F.monotonically_increasing_id()), "exact-dedup")
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))).alias("best")
    classes = (compared.groupBy("content_hash", "variant").agg(F.count("*").alias("group_size"), best)
               .select("content_hash", "variant", "group_size", (-F.col("best.id")).alias("keep_id"),
                       (-F.col("best.row")).alias("keep_row")))
    shared = (compared.join(classes, ["content_hash", "variant"])
              .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                      "text_sha256", "content_hash"))
    single = (listed.join(repeated, "content_hash", "left_anti")
              .select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                      F.lit(True).alias("kept"), "text_sha256", "content_hash"))
    return single.unionByName(shared)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``duplicate_classes`` keeps, with all their columns."""
    kept = (duplicate_classes(docs).groupBy("doc_id", F.col("content_hash").alias("content"))
            .agg(F.max("kept").alias("kept"), F.count("*").alias("copies")).where("kept"))
    return keep_listed(docs, kept, F.unhex(F.md5(without_spaces(F.col("text")))))


def keep_listed(docs: DataFrame, kept: DataFrame, content: Column) -> DataFrame:
    """Rows of ``docs`` whose id and ``content`` are listed in ``kept``, once each.

    ``kept`` has one row per ``doc_id`` and ``content``, with the number of ``copies`` in ``docs``. Such copies differ at
    most in other columns; any one of them stays.
    """
    listed = kept.select(F.col("doc_id").alias("_id"), F.col("content").alias("_listed"), "copies")
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_content") == F.col("_listed"))
    marked = docs.withColumn("_content", content)
    once = marked.join(listed.where("copies = 1"), match, "left_semi")
    repeated = marked.join(listed.where("copies > 1"), match, "left_semi").dropDuplicates(["doc_id", "_content"])
    return once.unionByName(repeated).drop("_content")
