"""Vectorised words and hashes over the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts of a batch handled together have about this many bytes; a longer text comes alone.
PART_BYTES = 1 << 22
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def parts(batch: pa.RecordBatch, column: str = "text", size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text (or elements of arrays) each."""
    held = batch.column(column)
    lengths = pc.list_value_length(held) if pa.types.is_list(held.type) else pc.binary_length(held)
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts (and the last ends); null is ''."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, one per position in a block."""
    up, down = np.full(_BLOCK, _BASE, np.uint64), np.full(_BLOCK, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def byte_values(fold_case: bool = False) -> np.ndarray:
    """A 64-bit value per byte; with ``fold_case``, A-Z count as a-z."""
    byte = np.arange(256)
    if fold_case:
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return mix(byte.astype(np.uint64) + np.uint64(0xA0761D6478BD642F))


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and the index of each text's first word.

    Words are runs of bytes other than ASCII white space. The second array has one more element than
    there are texts.
    """
    visible = ~_SPACES[data]
    first = visible.copy()
    first[1:] &= ~visible[:-1]
    opens = bounds[:-1][np.diff(bounds) > 0]
    first[opens] = visible[opens]  # a text's first word does not continue the last text's
    starts = np.flatnonzero(first)
    value = byte_values(fold_case)
    value[_SPACES] = 0
    up, down = powers()
    hashes, ends, at = np.empty(len(starts), np.uint64), np.append(starts[1:], len(data)), 0
    while at < len(starts):
        last = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        block = data[starts[at]:ends[last - 1]]
        if len(block) > _BLOCK:  # one very long word, perhaps with very many spaces behind
            word = block[~_SPACES[block]]
            hashes[at] = xxhash.xxh3_64_intdigest(np.ascontiguousarray(value[word]).tobytes())
        else:
            inside = starts[at:last] - starts[at]
            hashes[at:last] = np.add.reduceat(value[block] * up[:len(block)], inside) * down[inside]
        at = last
    return mix(hashes), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` hashes, at the index of its first."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    factor = 1
    for i in range(size):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total += words[i:i + len(total)] * np.uint64(factor)
    return mix(total)
