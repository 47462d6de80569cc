"""Packing documents into fixed-length sequences by a configuration linear program."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from threadlens.llm.tables import numbered, rank_within, stored

#: Rounds of price updates; each adds one pattern with its share of the sequences.
ROUNDS = 120
#: Share of the sequences that the program plans; best fit closes the gaps of rounding with the rest.
PLANNED = 0.9
#: Words whose ids a worker remembers.
MEMO_WORDS = 400_000
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_CUT = re.compile(r"[ \t\n\r]+")


class WordIds(dict):
    """Token ids (little-endian 32-bit) by word, for tokenizers that drop white space.

    Such a tokenizer never merges across white space, so a text's ids are those of its words in
    turn. Most words are letters followed by punctuation, which it splits and lower-cases; their parts
    are looked up by the model alone.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.parts = tokenizer, {}
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def part(self, text: str) -> bytes:
        if text not in self.parts:
            if len(self.parts) >= MEMO_WORDS:
                self.parts.clear()
            seen = text if text.isascii() else self.letters.pre_tokenize_str(text)[0][0]
            self.parts[text] = np.array([t.id for t in self.tokenizer.model.tokenize(seen)], "<u4").tobytes()
        return self.parts[text]

    def __missing__(self, word: str) -> bytes:
        if match := _WORD.fullmatch(word):
            ids = self.part(match[1].lower()) + (self.part(match[2]) if match[2] else b"")
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, _CUT.split(text)))


@lru_cache(maxsize=2)
def load_words(tokenizer_json: str) -> WordIds:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenise every whole text, append ``end_id`` and cut what is longer than ``length``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``, ``ids``
    (little-endian 32-bit ids). A null or empty text gives one piece with ``end_id`` alone. The
    tokenizer file is read on the driver; it must drop white space between words and lower-case.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_words(content.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part, rows = batch.slice(first, 512), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    ids = words.encode(text.as_py() or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        held = ids[at:at + 4 * length]
                        rows.append((doc_id, piece, at // 4, len(held) // 4, zlib.crc32(held), held))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * keep_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of lengths that fits ``capacity`` (``values[l]`` for length ``l``).

    Unbounded knapsack by dynamic programming over the capacity.
    """
    lengths = np.flatnonzero(values > 0)
    worth, best, choice = values[lengths], np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        best[room] = best[room - 1]
        if fits:
            gains = worth[:fits] + best[room - lengths[:fits]]
            at = gains.argmax()
            if gains[at] > best[room]:
                best[room], choice[room] = gains[at], lengths[at]
    pattern, room = [], capacity
    while room:
        if choice[room]:
            pattern.append(choice[room])
            room -= choice[room]
        else:
            room -= 1
    return np.array(pattern)


def plan_sequences(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[int, list[int]]]:
    """Patterns and how often to use each, so that all ``counts[length]`` pieces are placed once.

    The linear program asks for the fewest patterns that cover every length as often as it occurs.
    Multiplicative weights price the lengths: in each round the most valuable pattern is used for
    an equal share of the sequences, and lengths covered ahead of their share become cheaper. The
    fractions are rounded down to what is left; what remains is filled best fit, longest first.
    Time and result depend on the number of lengths, not of pieces.
    """
    capacity = len(counts) - 1
    left, plan = counts.copy(), []
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return plan
    sequences = -(-int((counts * np.arange(capacity + 1)).sum()) // capacity)
    planned = max(1.0, PLANNED * sequences)
    rounds = min(rounds, int(planned))  # a round gives at least one sequence
    covered, used = np.zeros(capacity + 1), {}
    need, share = counts.astype(float), planned / rounds
    favour = 1 + 0.2 * np.arange(capacity + 1) / capacity  # long pieces first; short ones fit in later
    for _ in range(rounds):
        if not (covered + 1 <= need).any():
            break
        ahead = covered / np.maximum(need, 1)
        weights = np.where(covered + 1 <= need, np.exp(-4 * (ahead - ahead[lengths].min())) * favour, 0)
        pattern = best_pattern(weights * np.arange(capacity + 1), capacity)
        sizes, times = np.unique(pattern, return_counts=True)
        amount = min(share, ((need - covered)[sizes] / times).min())
        covered[sizes] += times * amount
        key = tuple(sorted(pattern.tolist(), reverse=True))
        used[key] = used.get(key, 0) + amount
    for pattern, amount in sorted(used.items(), key=lambda item: (-item[1], item[0])):
        sizes, times = np.unique(pattern, return_counts=True)
        if repeat := min(int(amount), int((left[sizes] // times).min())):
            left[sizes] -= times * repeat
            plan.append((repeat, list(pattern)))
    while len(lengths := np.flatnonzero(left)):
        room, pattern, free = capacity, [], left.copy()
        while len(fits := lengths[(lengths <= room) & (free[lengths] > 0)]):
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        sizes, times = np.unique(pattern, return_counts=True)
        repeat = int((left[sizes] // times).min())
        left[sizes] -= times * repeat
        plan.append((repeat, pattern))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are kept. Only the count of
    each length reaches the driver. A plan entry takes a run of consecutive ranks of each of its
    lengths, so a piece finds its place from its length and its rank.
    """
    rows = stored(numbered(pieces), "packing")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():
        counts[length] = n
    starts, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for repeat, pattern in plan_sequences(counts):
        offset = 0
        for length in pattern:
            starts.append((length, taken[length], sequence, offset))
            taken[length] += repeat
            offset += length
        sequence += repeat
    table = np.array(sorted(starts), np.int64).reshape(-1, 4)
    keys = table[:, 0] << 48 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1], "offset": table[at, 3]})

    return (rank_within(rows, "length", "_rank").withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
