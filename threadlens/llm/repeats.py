"""Removal of every passage that occurs more than once in a corpus.

A suffix array truncated to ``length`` bytes would put equal windows side by side. Only its groups of
equal suffixes matter here, so none is ordered by its leading bytes: hashes of ever more text, called digits
below, tell suffixes apart, and each pass keeps only those that still have an equal:

1. Of the windows that overlap, equal ones select the same 64-byte run inside (the one with the least
   hash), so one such run stands for about 60 suffixes. Runs that occur once are done.
2. The next digit is the whole stretch of text covered by a run's windows. Where it repeats, all of them do.
3. What is left is ordered by the full ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.tables import stored
from threadlens.llm.textbytes import byte_values, mix, parts, text_bytes

#: Bytes of the runs that the first pass compares.
FIRST_DIGIT = 64
#: Text looked at together; longer texts are taken in overlapping pieces.
PART = 1 << 20
#: A run with more different surroundings than this is ordered as single rows instead of in one task.
MOST_SURROUNDINGS = 50_000
_BASE = 0x9E3779B97F4A7C15 | 1
_RANGE = "text_key long, first int, last int"


def joined(first: np.ndarray, width: int, second: np.ndarray, after: int) -> tuple[np.ndarray, int]:
    """Hashes of runs made of one of ``first`` (``width`` bytes) and the one of ``second`` behind it."""
    count = max(len(second) - width, 0)
    return first[:count] * np.uint64(pow(_BASE, after, 1 << 64)) + second[width:width + count], width + after


def run_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, the hashes of all runs of so many bytes, at the index of their first byte.

    Runs are joined from runs of half their length, so the time hardly grows with the sizes.
    """
    held, width, done = byte_values()[data], 1, [None] * len(sizes)
    while width <= max(sizes):
        for i, size in enumerate(sizes):
            if size & width:
                done[i] = (held, width) if done[i] is None else joined(held, width, *done[i])
        held, width = joined(held, width, held, width)
    return [mix(hashes) for hashes, _ in done]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, 1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[:len(values) - width + 1], left[width - 1:len(values)])


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Where a window of ``size`` bytes fits into its text."""
    inside = np.ones(max(int(bounds[-1]) - size + 1, 0), bool)
    for end in bounds[1:-1]:
        inside[max(end - size + 1, 0):end] = False
    return np.flatnonzero(inside)


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Windows in a row that select the same run: first and last start, the run's hash, the stretch's hash."""
    starts = window_starts(bounds, length)
    if not len(starts):
        return tuple(np.empty(0, kind) for kind in (int, int, np.uint64, np.uint64))
    run, window = run_hashes(data, (FIRST_DIGIT, length))
    place = np.uint64((1 << 24) - 1)  # the low bits tell where the least hash lies; the leftmost counts
    least = sliding_minimum((run & ~place) | np.arange(len(run), dtype=np.uint64), length - FIRST_DIGIT + 1)
    chosen = (least[starts] & place).astype(np.int64)
    cuts = np.flatnonzero((np.diff(chosen) != 0) | (np.diff(starts) != 1)) + 1
    opens, closes = np.insert(cuts, 0, 0), np.append(cuts, len(starts)) - 1
    first, last = starts[opens], starts[closes]
    # the first and the last window cover the stretch between them
    whole = mix(window[first] * np.uint64(3) + window[last] * np.uint64(7) + (last - first).astype(np.uint64))
    return first, last, run[chosen[opens]], whole


def find_stretches(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, size=PART):
                data, bounds = text_bytes(part.column("text"))
                keys = part.column("text_key").to_numpy()
                for at in range(0, len(data), 8 * PART):
                    piece = data[at:at + 8 * PART + length - 1]
                    edges = np.unique(np.clip(bounds - at, 0, len(piece)))
                    first, last, digit, whole = stretches(piece, edges, length)
                    text = np.searchsorted(bounds, first + at, "right") - 1
                    shift = at - bounds[text]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[text]), pa.array((first + shift).astype(np.int32)), pa.array((last + shift).astype(np.int32)),
                         pa.array(digit.view(np.int64)), pa.array(whole.view(np.int64))], ["text_key", "first", "last", "digit", "whole"])

    return texts.select("text_key", "text").mapInArrow(run, _RANGE + ", digit long, whole long")


def cut_stretches(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch listed in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(*(batch.column(name) for name in ("text_key", "text", "wanted")), strict=True):
                data = text.as_buffer()
                rows += [(key.as_py(), w["first"], w["digit"], w["alone"], data[w["first"]:w["last"] + length].to_pybytes()) for w in wanted.as_py()]
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["text_key", "first", "digit", "alone", "bytes"])

    return texts.mapInArrow(run, "text_key long, first int, digit long, alone boolean, bytes binary")


def repeated_ranges(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Order all windows of some stretches; ranges of those with an equal, for stretches that occur once."""
    data, bounds = text_bytes(rows.column("bytes").combine_chunks())
    starts = window_starts(bounds, length)
    windows = run_hashes(data, (length,))[0][starts]
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(starts), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    row = np.searchsorted(bounds, starts, "right") - 1
    found = np.flatnonzero(again & rows.column("alone").to_numpy()[row])
    cuts = np.flatnonzero((np.diff(found) != 1) | (np.diff(row[found]) != 0)) + 1
    opens, closes = found[np.insert(cuts, 0, 0)[:len(found)]], found[(np.append(cuts, len(found)) - 1)[:len(found)]]
    shift = rows.column("first").to_numpy()[row[opens]] - bounds[row[opens]]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows.column("text_key").to_numpy()[row[opens]]), pa.array((starts[opens] + shift).astype(np.int32)),
         pa.array((starts[closes] + shift).astype(np.int32))], ["text_key", "first", "last"])


def order_windows(rows: DataFrame, length: int) -> DataFrame:
    """``repeated_ranges`` of all rows that share a digit, a few digits at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            digits = batch.column("digit").to_numpy()
            cuts = np.flatnonzero(np.diff(digits)) + 1
            begins = held and held[-1].column("digit")[-1].as_py() != digits[0]
            if sum(x.nbytes for x in held) > PART and (begins or len(cuts)):
                cut = 0 if begins else int(cuts[-1])
                yield repeated_ranges(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield repeated_ranges(pa.Table.from_batches(held), length)

    return rows.repartition("digit").sortWithinPartitions("digit").mapInArrow(run, _RANGE)


def single_windows(rows: DataFrame, length: int) -> DataFrame:
    """The same for runs with very many surroundings: one row a window, counted before it is shuffled."""
    windows = (rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)))
               .select("text_key", "alone", (F.col("first") + F.col("at")).alias("first"),
                       F.unhex(F.md5(F.substring("bytes", F.col("at") + 1, F.lit(length)))).alias("window")))
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.where("alone").join(again, "window").select("text_key", "first", F.col("first").alias("last"))


def cut_ranges(joined_texts: DataFrame, length: int) -> DataFrame:
    """Remove the bytes under the listed windows from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data, kept, at, removed, spans = text.as_buffer(), [], 0, 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in ranges.as_py() or []):
                    if first > at or not spans:
                        kept.append(data[at:first].to_pybytes())
                        spans, at = spans + 1, first
                    removed += max(last + length - at, 0)
                    at = max(at, last + length)
                rows.append((len(data), removed, spans, b"".join(kept) + data[at:].to_pybytes()))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined_texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per row of ``docs``; ``kept`` holds the
    remaining bytes (a cut may fall inside a character), ``n_spans`` the number of removed stretches.
    All copies of a passage go, those in the same text and overlapping ones included. Texts are UTF-8; null counts
    as empty, and texts under ``length`` bytes stay whole. Repeated rows are copies of each other. Only
    ``doc_id`` and ``text`` are read. ``length`` must be 64 to 2000.

    Results are kept by a hash of the text, so equal texts share them.
    """
    filled = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(filled).alias("text_key"), filled.cast("binary").alias("text"))
    found = stored(find_stretches(texts.where(F.length("text") >= length), length), "repeats")
    digits = found.groupBy("digit").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
    again = stored(found.join(digits.where("n > 1").drop("n"), "digit"), "repeats")

    sample = F.min(F.struct("text_key", "first", "last")).alias("at")
    wholes = stored(again.where("mixed").groupBy("digit", "whole").agg(F.count("*").alias("n"), sample), "repeats")
    unsettled = wholes.groupBy("digit").agg(F.min("n").alias("least"), F.count("*").alias("around")).where("least = 1")
    wanted = (wholes.join(unsettled, "digit")
              .select("at.text_key", F.struct("digit", "at.first", "at.last", (F.col("n") == 1).alias("alone")).alias("want"))
              .groupBy("text_key").agg(F.collect_list("want").alias("wanted")))
    # every copy of a text gives the same pieces, of which one is enough
    pieces = stored(cut_stretches(texts.drop("doc_id").join(wanted, "text_key"), length).dropDuplicates(["text_key", "first"])
                    .join(unsettled.where(F.col("around") > MOST_SURROUNDINGS).select("digit", F.lit(True).alias("many")), "digit", "left"), "repeats")

    alone = wholes.where("n = 1").select("digit", "whole")
    settled = again.join(alone, ["digit", "whole"], "left_anti").select("text_key", "first", "last").distinct()
    ranges = stored(settled.unionByName(order_windows(pieces.where("many is null").drop("many"), length))
                    .unionByName(single_windows(pieces.where("many"), length))
                    .groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "repeats")
    return cut_ranges(texts.join(ranges, "text_key", "left").select("doc_id", "text", "ranges"), length)
