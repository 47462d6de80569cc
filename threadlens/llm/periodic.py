"""Find stretches of words that repeat with a fixed period, and cut them to one period."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.textbytes import mix, parts, text_bytes, word_hashes

#: A run repeats its period at least so often, and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
_RUNS = "array<struct<start: long, length: long, period: long>>"


def same_groups(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number per position in ``at``, equal where ``keys`` are; positions whose key no other has are left out.

    Returns the positions in order of number, then position, and their numbers.
    """
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    shared = ~new
    shared[:-1] |= ~new[1:]
    number = (np.cumsum(new) - 1)[shared]
    span = int(at[-1]) + 1 if len(at) else 1
    both = np.sort(number * span + at[order[shared]])
    return both % span, both // span


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """``start, length, period`` rows of all runs, by start and period.

    ``words`` are hashes of words and ``texts`` says which text each is from; a run stays inside one text.

    Every word adds one to the match length of a lag (the distance back to an earlier occurrence)
    and ends the lags it does not continue; a lag that ends with enough matches gives a run. Of
    all earlier occurrences only one can carry a run of a given size: for periods over half of m and up to m, the
    latest place where the same m words began, since m words inside a run recur at whole periods only. So each
    doubling of m looks at one lag per word, and words whose m words occur once leave the search.
    """
    at, number = same_groups(mix(words) + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(len(words)))
    runs, m = [], 1
    while len(at):
        lag = np.zeros(len(at), np.int64)
        lag[1:] = np.where(number[1:] == number[:-1], at[1:] - at[:-1], 0)
        order = np.argsort(at)
        at, number, lag = at[order], number[order], lag[order]
        ends = np.ones(len(at) + 1, bool)  # where a lag begins, after the last one ended
        ends[1:-1] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(ends)
        matches, period = np.diff(first) + m - 1, lag[first[:-1]]
        length = matches + period
        long_enough = (period > m // 2) & (period <= m) & (length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period))
        runs.append(np.stack([at[first[:-1]] - period, length, period], 1)[long_enough])
        follows = np.searchsorted(at, at + m)  # the next m words
        follows[follows == len(at)] = 0
        doubled = at[follows] == at + m
        at, number = same_groups((number * (number.max() + 1) + number[follows])[doubled], at[doubled])
        m *= 2
    found = np.concatenate([*runs, np.empty((0, 3), np.int64)])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run of words that repeats at least four times, and the text with each run cut to its first period.

    Words are separated by ASCII white space. A run is a stretch of at least six consecutive words with smallest period
    q and at least 4 q words, as long as it can be. Returns ``doc_id, n_words, runs, collapsed``, one row per row
    of ``docs``: ``runs`` by start (a word number from 0) and period, ``collapsed`` the words that no run holds
    after its first q, joined by single spaces. Only ``doc_id`` and ``text`` are read.

    A null, empty or blank text has no words, no runs and an empty ``collapsed``. Runs may overlap. Work grows with
    n log n for a text of n words, also when one word fills it. Words are compared by 64-bit hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in parts(batch)):
            data, bounds = text_bytes(part["text"])
            words, first = word_hashes(data, bounds)
            counts = np.diff(first)
            runs = find_runs(words, np.repeat(np.arange(len(counts)), counts))
            after = np.zeros(len(words) + 1, np.int64)  # runs that hold a word after their first period
            np.add.at(after, runs[:, 0] + runs[:, 2], 1)
            np.add.at(after, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(after[:-1]) == 0
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            runs[:, 0] -= first[owner]
            texts = []
            for row in range(len(counts)):
                said = data[bounds[row]:bounds[row + 1]].tobytes().split()
                keep = kept[first[row]:first[row + 1]]
                texts.append(b" ".join(said if keep.all() else compress(said, keep)))
            listed = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, listed),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, n_words long, runs {_RUNS}, collapsed string")
