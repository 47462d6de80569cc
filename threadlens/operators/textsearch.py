"""Case-insensitive substring joins: which texts contain which search patterns.

With a few thousand patterns (topics) at most, they are broadcast and every text is tested
against each in one pass over the texts. A longer list is joined through a q-gram index instead: each pattern is keyed by its first ``q`` characters, each text is
exploded into its distinct grams, the two are equi-joined and the containment is verified.
Every match shares its key with the text, so the result is exact, and no text-pattern pair is
formed without a shared gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.joins import broadcast_if_bounded

GRAM = 3
#: With more patterns than this, texts are looked up in the gram index instead of being tested against each.
MOST_TESTS = 4096


def _grams_of_length(k: int):
    length = F.length("_text")
    # sequence(1, 0) counts down, so texts shorter than k yield short pieces; they are filtered out.
    starts = F.sequence(F.lit(1), F.greatest(length - k + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.struct(F.lit(k).alias("_k"), F.substring(F.col("_text"), i, F.lit(k)).alias("_g")))


def _gram_index(texts: DataFrame, q: int) -> DataFrame:
    grams = [_grams_of_length(k) for k in range(1, q + 1)]
    everything = F.array(F.struct(F.lit(0).alias("_k"), F.lit("").alias("_g")))
    all_grams = F.array_distinct(F.filter(F.concat(everything, *grams), lambda s: F.length(s["_g"]) == s["_k"]))
    return texts.select("*", F.explode(all_grams).alias("_gram")).select(
        "*", F.col("_gram._k").alias("_k"), F.col("_gram._g").alias("_g")).drop("_gram")


def contains_join(texts: DataFrame, text, patterns: DataFrame, pattern, q: int = GRAM,
                  max_broadcast_rows: int = MOST_TESTS) -> DataFrame:
    """All (text row, pattern row) pairs where lower(text) contains lower(pattern).

    ``text`` and ``pattern`` are Columns over the respective frames. Null patterns or texts
    match nothing; patterns are used as given (spaces kept).
    """
    left = texts.withColumn("_text", F.lower(text)).where(F.col("_text").isNotNull())
    right = patterns.withColumn("_pattern", F.lower(pattern)).where(F.col("_pattern").isNotNull())
    small, bounded = broadcast_if_bounded(right, max_broadcast_rows)
    if bounded:
        return left.join(small, F.col("_text").contains(F.col("_pattern"))).drop("_text", "_pattern")
    keyed = right.select("*", F.least(F.length("_pattern"), F.lit(q)).alias("_pk"),
                         F.substring("_pattern", 1, q).alias("_pg"))
    index = _gram_index(left, q)
    joined = index.join(keyed, (index["_k"] == keyed["_pk"]) & (index["_g"] == keyed["_pg"]))
    return joined.where(F.col("_text").contains(F.col("_pattern"))).drop("_text", "_pattern", "_k", "_g", "_pk", "_pg")


def mentions_join(texts: DataFrame, text, patterns: DataFrame, pattern) -> DataFrame:
    """All (text row, pattern row) pairs where the text holds the pattern as a word or phrase of its own.

    Case and white space around the pattern don't matter, accents do. There may be no letter or digit directly before or
    after the pattern. A blank pattern matches nothing. A pair comes once, however often the text holds the pattern.
    """
    bare = F.regexp_replace(pattern, r"(?U)^\s+|\s+$", "")
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.lower(bare), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    # The phrase comes first, so that what stands around it is only looked at where it was found.
    alone = F.concat(quoted, F.lit(r"(?<![\p{L}\p{Nd}]"), quoted, F.lit(r")(?![\p{L}\p{Nd}])"))
    # Both sides are prepared here, once for each row and not for each pair.
    found = contains_join(texts.withColumn("_said", F.lower(text)), F.col("_said"), patterns.where(bare != "").withColumn("_alone", alone), bare)
    return found.where(F.rlike("_said", "_alone")).drop("_said", "_alone")
