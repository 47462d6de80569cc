"""A minimal perfect hash: numbers a fixed set of 64-bit keys from 0 without gaps in about four bits a key.

Each level is a bit array with two bits a key. A key whose place no other key takes is settled there
by a one; the others go on to the next, smaller level. The number of a key is the count of ones in front of its own.
"""

from __future__ import annotations

import numpy as np

from threadlens.llm.textbytes import mix


def places(keys: np.ndarray, level: int, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word, and the bit in it, that each key takes in a level of so many words."""
    at = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % (np.asarray(words, np.uint64) * np.uint64(64))
    return (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Words in each level, and the words of all levels, for distinct ``keys`` (unsigned 64-bit)."""
    sizes, levels = [], []
    while len(keys):
        size = len(keys) // 32 + 1
        word, bit = places(keys, len(sizes), size)
        at = word * 64 + bit.astype(np.int64)
        alone = np.bincount(at, minlength=size * 64) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        keys = keys[~alone[at]]
    return sizes, np.concatenate(levels or [np.empty(0, np.uint64)])


class PerfectHash:
    """Several such hashes, one per shard of the keys, looked up together."""

    def __init__(self, sizes: list[list[int]], words: list[np.ndarray]):
        depth = max(map(len, sizes), default=0)
        self.sizes = np.array([[*s, *[0] * (depth - len(s))] for s in sizes], np.int64).reshape(len(sizes), depth)
        self.starts = (np.cumsum(self.sizes) - self.sizes.ravel()).reshape(self.sizes.shape)
        self.words = np.concatenate([*words, np.empty(0, np.uint64)])
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def numbers(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """The number of each key, counted through all shards in order; any number, or -1, for a key that was not built in."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[shards[left], level] > 0]
            shard = shards[left]
            word, bit = places(keys[left], level, self.sizes[shard, level])
            word += self.starts[shard, level]
            bits = self.words[word]
            settled = (bits >> bit) & np.uint64(1) == 1
            in_front = bits & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[settled]] = (self.before[word] + np.bitwise_count(in_front))[settled]
            left = left[~settled]
        return found
