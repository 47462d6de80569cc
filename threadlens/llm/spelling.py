"""Group spelling variants: rare words that are one edit away from a much more frequent one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.tables import stored
from threadlens.llm.textbytes import parts

#: A run of Latin letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: A word is cut into pieces of about so many letters, but never into more than MOST_PIECES.
PIECE_CHARS = 3
MOST_PIECES = 8
_FLUSH = 200_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in the texts, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
            seen.clear()
            return rows

        for part in (part for batch in batches for part in parts(batch)):
            for text in part["text"].fill_null("").cast(pa.large_binary()).to_pylist():
                seen.update(WORD.findall(text.lower().decode()))  # bytes change the case of A-Z alone
            if len(seen) > _FLUSH:
                yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def chunk_keys(length: Column, shift: Column) -> Column:
    """For each piece of a word of ``length`` letters: the letters from it on, and a key of the chunks before and after it.

    The column ``word`` is ``shift`` letters longer than ``length``, so its second chunk starts that much later.
    """
    pieces = F.least(F.lit(MOST_PIECES), F.ceil(length / PIECE_CHARS)).cast("int")

    def one(piece: Column) -> Column:
        start, end = F.floor(length * piece / pieces).cast("int"), F.floor(length * (piece + 1) / pieces).cast("int")
        before, after = F.substring("word", F.lit(1), start), F.substring("word", end + shift + 1, length - end)
        return F.struct(F.when(piece > 0, length - start).alias("from_here"), F.xxhash64(length, piece, before, after).alias("key"))

    return F.transform(F.sequence(F.lit(0), pieces - 1), one)


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of ``words`` that differ by one letter inserted, deleted or replaced.

    One word is cut into pieces. An edit lies in one of them and leaves the two chunks around it whole, so the
    other word has both as well, the second one at most one place off. The first word is stored once per
    piece under its two chunks, the other under the grams it has in those places for each shift; pairs
    that meet are compared. Words that meet differ in about three letters, which bounds a
    group whatever the number of words. Both sides are shuffled: the stored words are a small file, but their
    pieces take many times its size in memory, too much to broadcast.
    """
    length = F.length("word")
    cut = words.select("word", F.inline(chunk_keys(length, F.lit(0))))
    shifted = words.select("word", "n", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("shift")).where(length - F.col("shift") >= least_length)
    grams = shifted.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(chunk_keys(length - F.col("shift"), F.col("shift"))))
    # with the last piece and all behind it in common too, the pair has met one piece earlier
    first_time = F.col("from_here").isNull() | (F.right("word", "from_here") != F.right("near", "from_here"))
    return (cut.join(grams.drop("from_here").hint("merge"), "key")
            .where((F.col("word") != F.col("near")) & first_time & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of ``word, form`` rows ends that begins at each word.

    Each round follows twice as many steps; a form is several times as frequent as its word, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = after.drop("moved")
        if after.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word of ``docs``: its most frequent near word, if that is ``ratio`` times as frequent.

    Words are runs of Latin letters with A-Z in lower case, at least ``least_length`` letters long and seen ``least_count``
    times. Near words differ by exactly one letter inserted, deleted or replaced; of equally frequent ones the first in code-point order
    counts. Returns one row per word: ``word, form, root, n, n_near, form_n``. ``form`` and ``form_n`` are null without
    a usual form; ``root`` follows forms to the last and is the word itself without one.

    Null and empty texts hold no words. Repeated rows count again. Only ``text`` is read.
    """
    words = stored(word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "spelling")
    best = near_words(words, least_length).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    judged = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "spelling")
    return (judged.join(last_forms(judged.where("form is not null")).hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
