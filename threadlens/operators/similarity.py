"""Nearest communities by embedding cosine: exact (blocked) and approximate (IVF).

Both forms compare vectors inside Spark groups with NumPy matrix products (``cogroup`` +
``applyInPandas``), keep the best ``k`` per query inside each group, and merge the partial
lists with a ``row_number`` group limit. No pair row is ever materialised outside a group, and
no group holds more than one block of queries and one block of candidates.

- Exact: queries and candidates are split into ``B`` hash blocks per vector length; every
  (query block, candidate block) pair is one group, so each vector is copied ``B`` times on
  each side. Work is quadratic by nature; memory per group is bounded by the block size and
  the kernel's query chunk.
- Approximate: spherical k-means (Spark ML, ``distanceMeasure="cosine"``) partitions the
  vectors into about sqrt(N) cells; each vector is stored in its nearest cell and each query
  probes its nearest cells, twice the square root of their number at every size. Cells are compared in
  blocks, so a large one is shared by several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.vectors import vector_norm
from threadlens.session import ensure_checkpoint_dir

PAIR_SCHEMA = "display_name string, other string, similarity double"


def usable_vectors(communities: DataFrame) -> DataFrame:
    """Communities with a non-null, non-zero vector, with its length as ``dim``."""
    return (communities.where(F.col("embedding").isNotNull())
            .select("display_name", "embedding", F.size("embedding").alias("dim"))
            .where(vector_norm(F.col("embedding")) > 0))


def _topk_kernel(k: int, chunk: int = 1024, columns: int = 512, pairs: int = 1 << 16):
    def kernel(queries, candidates):
        import numpy as np
        import pandas as pd

        def units(rows):
            """Names and vectors of length 1 in the order of names, without vectors that aren't finite."""
            names = rows["display_name"].to_numpy()
            order = np.argsort(names, kind="stable")
            vectors = np.stack(rows["embedding"].to_numpy()[order]).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            finite = np.isfinite(vectors).all(axis=1)
            return names[order][finite], vectors[finite]

        found_q, found_c, found_s = [], [], []
        if not queries.empty and not candidates.empty:
            (qnames, q), (cnames, c) = units(queries), units(candidates)
            own_from, own_to = np.searchsorted(cnames, qnames, "left"), np.searchsorted(cnames, qnames, "right")
            rough_c, width = c.astype(np.float32), max(1, min(columns, len(cnames)))
            # Twice the most by which a product in single precision can be off.
            slack = np.float32((c.shape[1] + 8) * 2.0 ** -22)
            # Queries are scored a chunk at a time, so memory stays chunk x candidates.
            for lo in range(0, len(qnames) if len(cnames) else 0, chunk):
                rough = q[lo:lo + chunk].astype(np.float32) @ rough_c.T
                for i in np.nonzero(own_from[lo:lo + chunk] < own_to[lo:lo + chunk])[0]:
                    rough[i, own_from[lo + i]:own_to[lo + i]] = -np.inf
                least = np.full(len(rough), -np.inf, dtype=np.float32)
                if width >= k:
                    # The k-th best of the columns' maxima: at least k candidates are as good.
                    tops = rough[:, :len(cnames) // width * width].reshape(len(rough), -1, width).max(axis=1)
                    least = np.partition(tops, width - k, axis=1)[:, width - k] - slack
                row, col = np.nonzero(rough >= least[:, None])
                others = rough[row, col] > -np.inf
                row, col = row[others], col[others]
                exact = np.empty(len(row))
                for at in range(0, len(row), pairs):
                    part = slice(at, at + pairs)
                    exact[part] = np.einsum("ij,ij->i", q[lo + row[part]], c[col[part]])
                # Similarity descending, name ascending (candidates are in the order of names).
                best = np.lexsort((col, -exact, row))
                row, col, exact = row[best], col[best], exact[best]
                kept = np.arange(len(row)) - np.searchsorted(row, row, "left") < k
                found_q.append(qnames[lo + row[kept]])
                found_c.append(cnames[col[kept]])
                found_s.append(exact[kept])
        empty = np.empty(0, dtype=object)
        return pd.DataFrame({"display_name": pd.Series(np.concatenate([empty, *found_q]), dtype=object),
                             "other": pd.Series(np.concatenate([empty, *found_c]), dtype=object),
                             "similarity": pd.Series(np.concatenate([np.empty(0), *found_s]), dtype="float64")})
    return kernel


def _merge_topk(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("display_name").orderBy(F.desc("similarity"), F.asc("other"))
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "display_name", "rank", "other", "similarity")


def exact_neighbours(communities: DataFrame, k: int = 10, block_rows: int = 16384) -> DataFrame:
    """For each community with a usable vector, the ``k`` most similar others of the same
    vector length (similarity descending, then name ascending), with ``rank``."""
    vectors = usable_vectors(communities)
    n = vectors.count()
    blocks = max(1, math.ceil(n / block_rows))
    keyed = vectors.withColumn("_blk", F.pmod(F.xxhash64("display_name"), F.lit(blocks)).cast("int"))
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = keyed.select("dim", F.col("_blk").alias("_q"), F.explode(others).alias("_c"), "display_name", "embedding")
    candidates = keyed.select("dim", F.explode(others).alias("_q"), F.col("_blk").alias("_c"), "display_name", "embedding")
    pairs = (queries.groupBy("dim", "_q", "_c").cogroup(candidates.groupBy("dim", "_q", "_c"))
             .applyInPandas(_topk_kernel(k), PAIR_SCHEMA))
    return _merge_topk(pairs, k)


def _assign_kernel(centroids, probes: int):
    def assign(batches):
        import numpy as np
        import pandas as pd

        cells = np.asarray(centroids, dtype=np.float64)
        cells = cells / np.linalg.norm(cells, axis=1, keepdims=True)
        for batch in batches:
            if batch.empty:
                continue
            v = np.stack(batch["embedding"].to_numpy()).astype(np.float64)
            v = v / np.linalg.norm(v, axis=1, keepdims=True)
            ranked = np.argsort(-(v @ cells.T), axis=1)[:, :probes]
            yield pd.DataFrame({"display_name": batch["display_name"].astype(object), "embedding": batch["embedding"],
                                "home": pd.Series(ranked[:, 0], dtype="int32"), "probes": list(ranked.astype("int32"))})
    return assign


def _blocks(rows: DataFrame, name: str, block_rows: int) -> DataFrame:
    """Into how many blocks of about ``block_rows`` the rows of each ``_cell`` are dealt."""
    return rows.groupBy("_cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))


def approximate_neighbours(communities: DataFrame, k: int = 10, seed: int = 7, block_rows: int = 16384) -> DataFrame:
    """Approximate ``k`` nearest communities by cosine via k-means cells and multi-probe search.

    The returned similarities are exact cosines of the returned pairs; only the candidate set is
    approximate."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    ensure_checkpoint_dir(communities.sparkSession)
    vectors = usable_vectors(communities)
    results = None
    # The distinct vector lengths: a handful of values, whatever the catalogue size.
    dims = [r["dim"] for r in vectors.select("dim").distinct().collect()]
    for dim in dims:
        part = vectors.where(F.col("dim") == dim)
        n = part.count()
        cells = max(1, int(math.sqrt(n)))
        probe = min(cells, math.ceil(2 * math.sqrt(cells)))
        if cells > 1:
            model = KMeans(k=cells, seed=seed, distanceMeasure="cosine", featuresCol="_features", maxIter=20).fit(
                part.select(array_to_vector("embedding").alias("_features")))
            centroids = [c.tolist() for c in model.clusterCenters()]
        else:
            centroids = [[1.0] * dim]
        # Stored once: both the probing side and the member side read the same assignment.
        assigned = part.select("display_name", "embedding").mapInPandas(
            _assign_kernel(centroids, probe), "display_name string, embedding array<float>, home int, probes array<int>"
        ).checkpoint()
        queries = assigned.select(F.explode("probes").alias("_cell"), "display_name", "embedding")
        members = assigned.select(F.col("home").alias("_cell"), "display_name", "embedding")
        # One row per cell, so it is sent to all tasks, and the vectors are shuffled only once.
        sizes = F.broadcast(_blocks(queries.select("_cell"), "_qs", block_rows).join(_blocks(members.select("_cell"), "_cs", block_rows), "_cell").checkpoint())

        def block(count: str) -> F.Column:
            return F.pmod(F.xxhash64("display_name"), F.col(count)).cast("int")

        left = queries.join(sizes, "_cell").withColumn("_q", block("_qs")).withColumn("_c", F.explode(F.sequence(F.lit(0), F.col("_cs") - 1)))
        right = members.join(sizes, "_cell").withColumn("_c", block("_cs")).withColumn("_q", F.explode(F.sequence(F.lit(0), F.col("_qs") - 1)))
        # new names for old columns: both sides descend from the same rows
        columns = [F.col(c).alias(c) for c in ("_cell", "_q", "_c", "display_name", "embedding")]
        pairs = (left.select(columns).groupBy("_cell", "_q", "_c").cogroup(right.select(columns).groupBy("_cell", "_q", "_c"))
                 .applyInPandas(_topk_kernel(k), PAIR_SCHEMA))
        results = pairs if results is None else results.unionByName(pairs)
    if results is None:
        return communities.sparkSession.createDataFrame([], "display_name string, rank int, other string, similarity double")
    return _merge_topk(results, k)
