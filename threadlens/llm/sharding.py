"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.tables import numbered, rank_within, stored

#: Groups partitioned together in a task; more groups are taken in further blocks.
BLOCK_GROUPS = 20_000
#: A group above this share of one shard's even load is placed before the others.
LARGE_SHARE = 0.02


def difference(sizes: np.ndarray, owed: np.ndarray) -> np.ndarray:
    """Assign each size to one of ``len(owed)`` shards so that the loads come near ``owed``.

    Partial partitions hold one load per shard, sorted. The two with the largest spread are
    combined again and again, the lightest load of one with the heaviest of the other. The loads
    owed enter as a first partial partition with negative loads, so a perfect result ends even.
    """
    shards, alone = len(owed), np.zeros(len(owed))
    start = np.argsort(-owed, kind="stable")
    nodes: list[tuple] = [(-owed[start], None)] + [(size, None) for size in sizes.tolist()]
    heap = [(owed[start[-1]] - owed[start[0]], 0)] + [(-size, i) for i, (size, _) in enumerate(nodes[1:], 1)]
    heapq.heapify(heap)

    def loads(node: int) -> np.ndarray:
        if 0 < node <= len(sizes):  # one group, in the last slot
            alone[-1] = nodes[node][0]
            return alone.copy()
        return nodes[node][0]

    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = loads(a) + loads(b)[::-1]
        slots = total.argsort(kind="stable")
        total = total[slots]
        nodes.append((total, (a, b, slots)))
        heapq.heappush(heap, (total[0] - total[-1], len(nodes) - 1))
    places = {len(nodes) - 1: np.arange(shards)}  # where each slot of a node ends up
    for node in range(len(nodes) - 1, len(sizes), -1):
        a, b, slots = nodes[node][1]
        for part, inner in ((a, slots), (b, shards - 1 - slots)):
            places[part] = np.empty(shards, int)
            places[part][inner] = places[node]
            if 0 < part <= len(sizes):
                places[part] = places[part][-1]
        del places[node]
    shard_at = np.empty(shards, int)  # the loads owed tell which place is which shard
    shard_at[places[0]] = start
    return shard_at[[places[i] for i in range(1, len(sizes) + 1)]]


def loads_owed(placed: np.ndarray, rest: float) -> np.ndarray:
    """What each shard should still get of ``rest`` so that all come as near as possible to one level."""
    low = np.sort(placed)
    levels = (rest + np.cumsum(low)) / np.arange(1, len(low) + 1)
    level = levels[np.flatnonzero(levels >= low)[-1]]
    return np.maximum(level - placed, 0)


def assign_groups(groups: DataFrame, shards: int) -> DataFrame:
    """``key, shard`` for each row of ``groups`` (``key, bytes``), byte loads near equal.

    The few groups that are large against a shard (their number is bounded by
    ``shards / LARGE_SHARE``) are placed first. The rest is differenced in blocks, each towards its
    share of what the shards are still owed.
    """
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large_from = max(1.0, total / shards * LARGE_SHARE)
    large = groups.where(F.col("bytes") > large_from).orderBy("key").toPandas()
    sizes = large["bytes"].to_numpy(np.float64)
    large_shards = difference(sizes, np.full(shards, sizes.sum() / shards)) if len(large) else np.empty(0, int)
    owed = loads_owed(np.bincount(large_shards, sizes, shards), total - sizes.sum())
    share = owed / max(owed.sum(), 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def placed(block: pd.DataFrame) -> pd.DataFrame:
            sizes = block["bytes"].to_numpy(np.float64)
            return pd.DataFrame({"key": block["key"], "shard": difference(sizes, share * sizes.sum())})

        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_GROUPS:
                yield placed(pd.concat(held, ignore_index=True))
                held = []
        if held:
            yield placed(pd.concat(held, ignore_index=True))

    kind = groups.schema["key"].dataType.simpleString()
    rest = groups.where(F.col("bytes") <= large_from).mapInPandas(run, f"key {kind}, shard int")
    if large.empty:
        return rest
    large["shard"] = large_shards
    return rest.unionByName(groups.sparkSession.createDataFrame(large[["key", "shard"]], f"key {kind}, shard int"))


def shard_documents(docs: DataFrame, shards: int = 40, row_bytes: int = 16) -> DataFrame:
    """Place every row of ``docs`` in a shard; rows with equal texts share one.

    Returns ``doc_id, size, text_crc32, shard, slot``: size is the text's UTF-8 bytes plus
    ``row_bytes``, slot numbers a shard's rows from 0 without gaps. A null text counts as empty.
    Repeated rows are placed each for itself in the same shard, null ids stay null, and an empty
    table gives no rows. Equal texts are never split, so one group larger than an even share makes its
    shard larger; the others then level out below it. Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(numbered(docs.select(
        "doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text)).alias("key"))), "shards")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "shards")
    placed = stored(rows.join(assign_groups(groups, shards), "key").drop("key"), "shards")
    return rank_within(placed, "shard", "slot")
