"""Rule-based quality filter: word and line repetition, and zstandard compression bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.textbytes import parts, text_bytes, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
CHUNK_BYTES = 4096
#: Least compressed share of a text or chunk, by its length in bytes up to the next entry.
LEAST_SHARE = [(0, 0.0), (128, 0.4), (512, 0.38), (2048, 0.34), (8192, 0.3), (65536, 0.25)]
#: Greatest compressed share at some lengths, on a line between them: below that of base64 in words of any
#: length, above that of prose in Latin, Cyrillic and Korean script. Below 64 bytes nothing compresses.
GREATEST_SHARE = [(0, 9.0), (64, 1.05), (96, 1.01), (128, 0.985), (160, 0.96), (200, 0.93), (256, 0.905), (400, 0.865), (512, 0.835), (800, 0.79), (1024, 0.77),
                  (2048, 0.71), (4096, 0.65)]
#: A text fails when more than this share of its full chunks lies outside their band.
BAD_CHUNKS = 0.5


def repeated_words(words: np.ndarray, opens: np.ndarray, size: int = 8) -> np.ndarray:
    """For each text, its words that lie in a run of ``size`` words found twice or more in it."""
    text = np.repeat(np.arange(len(opens) - 1), np.diff(opens))
    runs = window_hashes(words, size)
    inside = np.flatnonzero(text[:len(runs)] == text[size - 1:]) if len(runs) else np.empty(0, int)
    keys = runs[inside] + text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    again = inside[order[np.append(equal, False) | np.insert(equal, 0, False)]] if len(keys) else inside
    depth = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + size, minlength=len(words) + 1)[:len(words) + 1]
    covered = np.insert(np.cumsum(np.cumsum(depth)[:len(words)] > 0), 0, 0)
    return covered[opens[1:]] - covered[opens[:-1]]


def outside_band(ratio: float, size: int) -> bool:
    low = next(share for length, share in reversed(LEAST_SHARE) if size >= length)
    return not low <= ratio <= np.interp(size, *zip(*GREATEST_SHARE, strict=True))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Text statistics and verdicts, one row per row of ``docs``, over whole texts.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio, bad_chunks,
    base_failed, kept``. ``base_failed`` marks fewer than 20 words or more than 30 % of words in
    repeated runs of eight. ``kept`` also asks for a compressed share (``ratio``) inside the band of the
    text's length, and at most half of its full 4096-byte chunks (``bad_chunks``: their share)
    outside theirs. A null or empty text has no words, ratio 1 and fails. Only ``doc_id`` and
    ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for part in parts(batch):
                data, bounds = text_bytes(part.column("text"))
                words, opens = word_hashes(data, bounds)
                repeats, rows = repeated_words(words, opens), []
                for i, text in enumerate(part.column("text")):
                    text, raw = text.as_py() or "", data[bounds[i]:bounds[i + 1]].tobytes()
                    lines = [line for line in text.split("\n") if line.strip(SPACES)]
                    ratio = len(squeeze(raw)) / len(raw) if raw else 1.0
                    chunks = [outside_band(len(squeeze(raw[at:at + CHUNK_BYTES])) / CHUNK_BYTES, CHUNK_BYTES)
                              for at in range(0, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)]
                    rows.append((int(opens[i + 1] - opens[i]), len(text) - sum(map(text.count, SPACES)),
                                 sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), int(repeats[i]), ratio,
                                 sum(chunks) / max(len(chunks), 1), outside_band(ratio, len(raw))))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_chunks", "outside"]
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, ", ".join(f"{n} {k}" for n, k in zip(names, ["long"] * 6 + ["double"] * 2 + ["boolean"], strict=True)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.col("outside") & (F.col("bad_chunks") <= BAD_CHUNKS))
            .drop("outside"))
