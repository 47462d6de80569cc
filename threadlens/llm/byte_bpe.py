"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.textbytes import parts

#: How a text is split before merging; BPE never merges across these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in parts of about this many characters.
PART_CHARS = 65_536
#: What the split pattern takes for white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No match goes on from a visible character to white space, so a text may be cut between them.
SAFE_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
LONG_SPACE = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{{PART_CHARS},}}")


class TextCodec:
    """Encodes texts of any length in parts, each as if the whole text had been encoded at once."""

    def __init__(self, rank_file: bytes):
        """``rank_file`` holds lines of base64 token and rank."""
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The token ids of ``text``, part by part.

        Of very long white space followed by a visible character, all but the last character are one match. It is
        merged as such, since the regex engine would give up on it.
        """
        start = 0
        for space in LONG_SPACE.finditer(text) if len(text) > PART_CHARS else ():
            end = space.end() - (space.end() < len(text))
            yield from self.encode_parts(text[start:space.start()])
            yield ids_of(self.unsplit, text[space.start():end])
            start = end
        yield from self.encode_parts(text[start:] if start else text)

    def encode_parts(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while len(text) - start > PART_CHARS and (cut := SAFE_CUT.search(text, start + PART_CHARS)):
            yield ids_of(self.split, text[start:cut.start()])
            start = cut.start()
        yield ids_of(self.split, text[start:])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.split.decode_bytes(ids[at:at + PART_CHARS].tolist()) for at in range(0, len(ids), PART_CHARS))


def ids_of(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def load_codec(rank_file: bytes) -> TextCodec:
    return TextCodec(rank_file)


def shared_ranks(df: DataFrame, rank_path: str):
    """The content of the rank file, read on the driver and sent to the executors."""
    with open(rank_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids array<int>``, one row per row of ``docs``.

    A null text counts as empty and gives an empty array. Only ``doc_id`` and ``text`` are read, so other columns
    may have any name.
    """
    ranks = shared_ranks(docs, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks.value)
        for part in (part for batch in batches for part in parts(batch)):
            ids = [np.concatenate(list(codec.encode(text or ""))) for text in part["text"].to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)])
            values = pa.array(np.concatenate(ids).view(np.int32))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, rank_path: str) -> DataFrame:
    """Raw bytes of ``doc_id, ids`` rows: ``doc_id, ids, bytes``.

    Bytes, not strings: ids cut out of a longer sequence may end inside a character. A null
    ``ids`` counts as empty.
    """
    ranks = shared_ranks(tokens, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks.value)
        for part in (part for batch in batches for part in parts(batch, "ids", 1 << 20)):
            texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in part["ids"]]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text, to compare encodings without storing them.

    The first digest is of the ids as little-endian 32-bit integers, the second of the bytes they decode to.
    Texts are encoded, decoded and hashed in one pass, a part at a time. A null text counts as empty.
    """
    ranks = shared_ranks(docs, rank_path)

    def digests(codec: TextCodec, text: str) -> tuple[int, str, str]:
        n, encoded, decoded = 0, hashlib.sha256(), hashlib.sha256()
        for ids in codec.encode(text):
            n += len(ids)
            encoded.update(ids.astype("<u4", copy=False))
            decoded.update(codec.decode(ids))
        return n, encoded.hexdigest(), decoded.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks.value)
        for part in (part for batch in batches for part in parts(batch)):
            rows = zip(*(digests(codec, text.as_py() or "") for text in part["text"]), strict=True)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, rows)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
