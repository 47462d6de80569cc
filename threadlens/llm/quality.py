"""Quality scores by nearest-neighbour voting in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.textbytes import parts, text_bytes, word_hashes

#: Kinds of bytes: small letter, capital, digit, space, line end, full stop or comma, other
#: sentence marks, brackets and quotes, other symbols, bytes of other scripts.
KINDS = 10
#: Words are counted in so many buckets, by their hash.
BUCKETS = 1024
FORM_TERMS = KINDS ** 3 + 5
TERMS = FORM_TERMS + BUCKETS
#: Labelled rows the space and the votes are built from, at most.
SAMPLE = 6000
LATENT = 48
NEIGHBOURS = 25
#: Documents whose similarities to the sample are held at once.
BLOCK = 512


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, 8)
    for kind, held in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                 b"\n\r\v\f", b".,", b"!?;:-", b"()[]{}\"'")):
        kinds[list(held)] = kind
    kinds[128:] = 9
    return kinds


def term_counts(column: pa.Array) -> np.ndarray:
    """Terms of each text: counts of three byte kinds in a row, of repeated words, and of each word without case."""
    data, bounds = text_bytes(column)
    kinds, texts = byte_kinds()[data], len(column)
    counts = np.zeros((texts, TERMS), np.float32)
    words, opens = word_hashes(data, bounds)
    for i in range(texts):
        own = kinds[bounds[i]:bounds[i + 1]]
        if len(own) > 2:
            counts[i, :KINDS ** 3] = np.bincount(own[:-2] * KINDS * KINDS + own[1:-1] * KINDS + own[2:], minlength=KINDS ** 3)
        said = words[opens[i]:opens[i + 1]]
        for gap in (1, 2, 3, 4):  # words that return after so many words
            counts[i, KINDS ** 3 + gap] = 4 * np.count_nonzero(said[gap:] == said[:-gap])
        if len(said) > 2:
            pairs = said[1:] + said[:-1] * np.uint64(3)
            counts[i, KINDS ** 3] = 4 * (len(pairs) - len(np.unique(pairs)))
    named, opens = word_hashes(data, bounds, fold_case=True)
    owner = np.repeat(np.arange(texts), np.diff(opens))
    np.add.at(counts, (owner, FORM_TERMS + (named % np.uint64(BUCKETS)).astype(np.int64)), 1)
    return counts


@dataclass
class LatentSpace:
    """Term weights, the projection, and the labelled vectors that vote."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        share = np.log1p(1000 * counts / np.maximum(counts[:, :KINDS ** 3].sum(1, keepdims=True), 1)) * self.weights
        latent = share @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors."""
        usual, scores = (self.labels.mean() if len(self.labels) else 0.5), np.empty(len(counts))
        k = min(neighbours, len(self.labels))
        for at in range(0, len(counts), BLOCK):
            if not k:
                scores[at:at + BLOCK] = usual
                continue
            cosines = self.project(counts[at:at + BLOCK]) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            close = np.take_along_axis(cosines, near, 1)
            # relative to the furthest of them, else all weigh nearly the same
            weight = np.maximum(close - close.min(1, keepdims=True), 0) + 1e-6
            scores[at:at + BLOCK] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.where(counts.any(1), np.clip(scores, 0, 1), usual)


def fit_space(counts: np.ndarray, labels: np.ndarray, latent: int = LATENT) -> LatentSpace:
    """Weigh terms by rarity and take the leading singular vectors of the labelled rows."""
    spread = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1
    space = LatentSpace(spread.astype(np.float32), np.eye(TERMS, dtype=np.float32), counts[:0], labels.astype(np.float32))
    if len(counts):
        def projected() -> np.ndarray:  # in blocks, to hold few copies of the counts
            return np.concatenate([space.project(counts[at:at + BLOCK]) for at in range(0, len(counts), BLOCK)])

        rows = projected()
        axes = np.random.default_rng(0).standard_normal((TERMS, latent + 16)).astype(np.float32)
        for _ in range(8):  # subspace iteration: far fewer axes are needed than there are terms
            axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
        seen = rows @ axes
        _, turn = np.linalg.eigh(seen.T @ seen)
        space.axes = np.ascontiguousarray((axes @ turn)[:, ::-1][:, :latent])
        space.vectors = projected()
    return space


def packed_counts(counts: np.ndarray) -> bytes:
    """The terms that occur, and how often."""
    held = np.flatnonzero(counts)
    return held.astype("<u2").tobytes() + counts[held].astype("<f4").tobytes()


def unpacked_counts(rows: list[bytes]) -> np.ndarray:
    counts = np.zeros((len(rows), TERMS), np.float32)
    for own, row in zip(counts, rows, strict=True):
        terms = len(row) // 6
        own[np.frombuffer(row, "<u2", terms)] = np.frombuffer(row, "<f4", terms, 2 * terms)
    return counts


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LatentSpace:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are left out, and the
    largest label of a repeated id counts. Of several texts with one id, the first in byte order of its terms is
    learned from. Without labelled rows every score will be 0.5.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                counts = term_counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), pa.array(map(packed_counts, counts), pa.binary())],
                    ["doc_id", "quality", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "quality", "text")
    rows = texts.mapInArrow(run, "doc_id long, quality int, counts binary")
    rows = rows.groupBy("doc_id", "quality").agg(F.min("counts").alias("counts")).toArrow().sort_by("doc_id")
    return fit_space(unpacked_counts(rows.column("counts").to_pylist()), rows.column("quality").to_numpy())


def score_quality(docs: DataFrame, space: LatentSpace) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its whole text has label 1.

    Every text is compared with all labelled vectors; they are bounded by the sample and
    broadcast. Null and empty texts get the labelled rows' mean. Only ``text`` enters a score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(space)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                scores = shared.value.score(term_counts(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, space: LatentSpace, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(space)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield part.filter(pa.array(shared.value.score(term_counts(part.column("text"))) >= threshold))

    return docs.mapInArrow(run, docs.schema)
