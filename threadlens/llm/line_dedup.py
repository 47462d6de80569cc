"""Drop lines that many documents share, looked up in compact arrays instead of a join."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm import perfect_hash
from threadlens.llm.tables import stored
from threadlens.llm.textbytes import parts

#: Lines in a shard of the index, on average.
SHARD_LINES = 1_000_000
#: Shards sent to the executors at a time: about 21 bytes a line, 256 MB in all.
ROUND_SHARDS = 12
_SPACES = b" \t\n\v\f\r"
_INSIDE = bytes(range(0x80, 0xC0))  # bytes that continue a character
_NO_ID = np.iinfo(np.int64).min


def line_keys(text: bytes, least_chars: int) -> Iterator[tuple[int, int]]:
    """Number and hash of each line that is long enough without outer white space; ASCII case doesn't matter."""
    for number, line in enumerate(text.split(b"\n")):
        if len(line) >= least_chars:
            key = line.strip(_SPACES).lower()
            if len(key) >= 4 * least_chars or len(key.translate(None, _INSIDE)) >= least_chars:
                yield number, xxhash.xxh3_64_intdigest(key)


def texts_of(part: pa.RecordBatch) -> list[bytes]:
    return part["text"].fill_null("").cast(pa.large_binary()).to_pylist()


def common_lines(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """``line, n_docs, last_doc``: hash of each line held by enough documents, how many, and the greatest id of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in parts(batch)):
            held = [{key for _, key in line_keys(text, least_chars)} for text in texts_of(part)]
            rows = np.repeat(np.arange(len(held)), [len(keys) for keys in held])
            lines = np.fromiter((key for keys in held for key in keys), np.uint64, len(rows))
            yield pa.RecordBatch.from_arrays([pa.array(lines.view(np.int64)), part["doc_id"].take(pa.array(rows))], ["line", "doc_id"])

    return (docs.mapInArrow(run, "line long, doc_id long")
            .groupBy("line").agg(F.count("*").cast("int").alias("n_docs"), F.max("doc_id").alias("last_doc"))
            .where(F.col("n_docs") >= least_docs))


def shard_of(line: Column, shards: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(line, 32) * F.lit(shards), 32)


def index_shard(lines: pa.Table) -> pa.Table:
    """One row with the hash of a shard's lines and, in its order, their fingerprints, counts and last documents."""
    keys = lines["line"].to_numpy().view(np.uint64)
    sizes, words = perfect_hash.build(keys)
    order = np.argsort(perfect_hash.PerfectHash([sizes], [words]).numbers(keys, np.zeros(len(keys), np.int64)))
    arrays = [words, keys[order], lines["n_docs"].to_numpy()[order], lines["last_doc"].fill_null(_NO_ID).to_numpy()[order]]
    return pa.Table.from_arrays([lines["shard"][:1], pa.array([sizes], pa.list_(pa.int64())), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                                ["shard", "sizes", "words", "fingerprints", "n_docs", "last_docs"])


class LineIndex:
    """The shards from ``first`` on of an index of ``shards`` shards, in memory."""

    def __init__(self, rows: list[dict], first: int, shards: int):
        rows = sorted(rows, key=lambda row: row["shard"])
        self.first, self.shards, self.rank = first, shards, np.full(ROUND_SHARDS + 1, -1)
        self.rank[[row["shard"] - first for row in rows]] = np.arange(len(rows))
        self.hash = perfect_hash.PerfectHash([row["sizes"] for row in rows], [np.frombuffer(row["words"], np.uint64) for row in rows])
        self.fingerprints, self.n_docs, self.last_docs = (
            np.frombuffer(b"".join(row[name] for row in rows), kind)
            for name, kind in (("fingerprints", np.uint64), ("n_docs", np.int32), ("last_docs", np.int64)))

    def kept_elsewhere(self, lines: np.ndarray, docs: np.ndarray, least_docs: int) -> np.ndarray:
        """Whether at least ``least_docs`` documents hold the line and another one than ``docs`` keeps it."""
        shard = ((lines >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64) - self.first
        shard = self.rank[np.where(shard < 0, -1, np.minimum(shard, len(self.rank) - 1))]
        asked = np.flatnonzero(shard >= 0)
        number = self.hash.numbers(lines[asked], shard[asked])
        asked, number = asked[number >= 0], number[number >= 0]
        known = (self.fingerprints[number] == lines[asked]) & (self.n_docs[number] >= least_docs)
        gone = np.zeros(len(lines), bool)
        gone[asked] = known & (self.last_docs[number] != docs[asked])
        return gone


def drop_common_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """Every text without the lines that at least ``least_docs`` documents hold, which only the greatest ``doc_id`` keeps.

    Lines end at ``\\n`` and are equal without outer ASCII white space and ASCII case; lines shorter than
    ``least_chars`` code points stay. Returns ``doc_id, text, n_lines, n_dropped``, one row per row of
    ``docs``; other columns may have any name.

    * a null or empty text is one empty line and comes back as ''.
    * repeated rows count as documents of their own; all rows with the greatest id keep the line.
    * a null ``doc_id`` is less than any other; a line held by such rows alone stays in all of them.

    The distinct hashes of common lines are numbered by a sharded minimal perfect hash. A few shards at a time are
    sent to all executors, so the memory they take is bounded however many lines there are, and each
    document looks its lines up where it is read. Lines are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    lines = stored(common_lines(docs, least_chars, least_docs), "line-dedup")
    shards = max(1, -(-lines.count() // SHARD_LINES))
    index = stored(lines.withColumn("shard", shard_of(F.col("line"), shards)).groupBy("shard").applyInArrow(
        index_shard, "shard long, sizes array<long>, words binary, fingerprints binary, n_docs binary, last_docs binary"), "line-dedup")
    left = docs.withColumns({"n_lines": F.regexp_count("text", F.lit("\n")).cast("long") + 1, "n_dropped": F.lit(0).cast("long")})
    for first in range(0, shards, ROUND_SHARDS):
        if first:  # each round works on what the last one left
            left = stored(left, "line-dedup")
        some = index.where(F.col("shard").between(first, first + ROUND_SHARDS - 1)).toArrow().to_pylist()
        left = without_listed(left, spark.sparkContext.broadcast(LineIndex(some, first, shards)), least_chars, least_docs)
    return left


def without_listed(docs: DataFrame, index, least_chars: int, least_docs: int) -> DataFrame:
    """``docs`` without the lines that the broadcast ``index`` says another document keeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in parts(batch)):
            texts = texts_of(part)
            held = [(row, number, key) for row, text in enumerate(texts) for number, key in line_keys(text, least_chars)]
            rows = np.array([row for row, _, _ in held], np.int64)
            lines = np.array([key for _, _, key in held], np.uint64)
            ids = part["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            dropped = defaultdict(set)
            for at in np.flatnonzero(index.value.kept_elsewhere(lines, ids[rows], least_docs)):
                dropped[held[at][0]].add(held[at][1])
            for row, numbers in dropped.items():
                texts[row] = b"\n".join(line for number, line in enumerate(texts[row].split(b"\n")) if number not in numbers)
            counts = part["n_dropped"].to_numpy(zero_copy_only=False) + [len(dropped.get(row, ())) for row in range(len(texts))]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), part["n_lines"], pa.array(counts, pa.int64())], part.schema.names)

    return docs.mapInArrow(run, docs.schema)
