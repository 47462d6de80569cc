"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default ceilings for broadcasting a lookup side; above either the join shuffles both sides.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                         max_bytes: int = BROADCAST_BYTE_LIMIT) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast only when it is proven to hold at most ``max_rows`` rows and
    ``max_bytes`` bytes, measured as JSON text (more than the rows take in memory for numbers).

    The measurement is one cheap job over a small lookup input (topics, manifests). Returns the
    (possibly hinted) frame and whether the hint was applied; callers that have a better plan
    for large inputs use the flag to switch to it.
    """
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first()
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df), True
    return df, False


def left_join_sparse(rows: DataFrame, lookup: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join with ``lookup`` on ``key``, which is null in a large share of ``rows``.

    Null keys match nothing, yet a plain join sends them all to one task. Here such rows are dealt
    out by ``spread``, a column with many values of the same type as ``key``.
    """
    dealt = rows.withColumns({"_keyed": F.col(key).isNotNull(), "_at": F.coalesce(key, spread)})
    return (dealt.join(lookup.withColumnRenamed(key, "_of"), F.col("_keyed") & (F.col("_at") == F.col("_of")), "left")
            .drop("_keyed", "_at", "_of"))
