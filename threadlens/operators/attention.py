"""A small attention model over known words: sentence vectors and two-class sentiment for texts of any length.

The model has a vector per known word, one attention step, one step with a hidden layer, and a linear head. It
knows no word positions, so a text counts as its distinct known words and how often each occurs. That gives
the same result as attention over all words in turn, in memory that depends on the vocabulary and not on the
length of the text, and makes the vector independent of word order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import numpy as np

WORD = re.compile(r"[^\W\d_]+")
#: Attention weights held at once.
CELLS = 1 << 20
LABELS = ("NEGATIVE", "POSITIVE")


class AttentionModel:
    """``weights`` holds ``words``, their ``vectors``, the matrices ``query``, ``key``, ``value``, ``hidden``, ``output``, and ``classes``.

    With X the vectors of a text's known words (maximal runs of letters in lower case), one row per occurrence,
    and d their width::

        H = X + softmax(X query (X key)' / sqrt(d)) X value
        v = mean over rows of H + max(H hidden, 0) output

    v is the text's vector, and softmax(v classes) its chances to be negative and positive.
    """

    def __init__(self, weights: Mapping):
        self.number = {word: i for i, word in enumerate(weights["words"])}
        self.vectors, query, key, value, self.hidden, self.output, self.classes = (
            np.array(weights[name], np.float64) for name in ("vectors", "query", "key", "value", "hidden", "output", "classes"))
        self.asks = self.vectors @ query / math.sqrt(self.vectors.shape[1])
        self.keys, self.values = self.vectors @ key, self.vectors @ value

    def known_words(self, text: str | None) -> list[tuple[int, int]]:
        """Number and count of each known word of ``text``, by number."""
        said = Counter(WORD.findall((text or "").lower()))
        return sorted((self.number[word], n) for word, n in said.items() if word in self.number)

    def encode(self, texts: Sequence[str | None]) -> np.ndarray:
        """One vector per text, all NaN for a text without known words.

        Texts with equally many distinct words are computed together, so none is padded.
        """
        known = [self.known_words(text) for text in texts]
        sizes = np.array([len(words) for words in known], np.int64)
        vectors = np.full((len(known), self.vectors.shape[1]), np.nan)
        for size in np.unique(sizes[sizes > 0]):
            rows, some = np.flatnonzero(sizes == size), max(1, CELLS // int(size) ** 2)
            for at in range(0, len(rows), some):
                words = np.array([known[row] for row in rows[at:at + some]])
                vectors[rows[at:at + some]] = self.pooled(words[..., 0], words[..., 1])
        return vectors

    def pooled(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The vectors of texts from the numbers and counts of their words, one row per text."""
        keys, values, total = self.keys[words].swapaxes(1, 2), self.values[words], 0
        block = max(1, CELLS // words.size)
        for at in range(0, words.shape[1], block):
            asking = words[:, at:at + block]
            scores = self.asks[asking] @ keys
            share = np.exp(scores - scores.max(2, keepdims=True)) * counts[:, None]
            seen = self.vectors[asking] + share @ values / share.sum(2, keepdims=True)
            total += ((seen + np.maximum(seen @ self.hidden, 0) @ self.output) * counts[:, at:at + block, None]).sum(1)
        return total / counts.sum(1, keepdims=True)

    def classify(self, texts: Sequence[str | None]) -> list[tuple[str | None, float]]:
        """The likelier label of each text and its chance; no label for a text without known words."""
        logits = self.encode(texts) @ self.classes
        chances = 1 / (1 + np.exp(logits[:, ::-1] - logits))
        return [(None, math.nan) if math.isnan(row[0]) else (LABELS[row.argmax()], float(row.max())) for row in chances]


def attention_classifier(weights: Mapping) -> Callable:
    """A loader of the model for ``operators.inference.ModelScorer``."""
    return lambda: AttentionModel(weights).classify


def attention_encoder(weights: Mapping) -> Callable:
    """A loader of the model for ``operators.inference.embed_text``."""
    return lambda: AttentionModel(weights).encode
