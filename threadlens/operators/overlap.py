"""Commenter overlap between communities (Jaccard similarity of commenter sets).

Communities are compared in blocks: each task gets the commenters of two blocks and counts, one
community at a time, how many it shares with each of the other block. Only the pairs asked for leave the
task, so no pair is ever shuffled to be counted.

Authors active nearly everywhere (a moderation bot, say) are "heavy": they would link almost all pairs. Pairs are
found through the others, and the heavy authors two communities share are then added exactly.
For the top k of a community, a pair that shares only heavy authors has Jaccard h / (n_a + n_b - h), which
for a fixed community and a fixed heavy set of the partner falls with the partner's size, so only the
``k + 1`` smallest communities of each heavy set can enter any top-k list; those are paired with each
community whose heavy set intersects theirs.

For all pairs above a fixed Jaccard, only the rarest commenters of each community propose partners.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.session import ensure_checkpoint_dir

#: An author in more than one of so many communities is heavy, if that is more than ``HEAVY_DEGREE`` communities.
HEAVY_SHARE = 16
HEAVY_DEGREE = 1000
BLOCK_COMMUNITIES = 50_000
#: The most pairs that a task holds at a time.
PAIRS_AT_ONCE = 1 << 22


def commenter_sets(comments: DataFrame, post_communities: DataFrame) -> DataFrame:
    """Distinct (community, author) pairs: non-null authors of comments on the community's posts.
    ``post_communities`` holds ``post_id`` and ``community``."""
    pairs = (comments.where(F.col("author").isNotNull()).select("post_id", "author").distinct()
             .join(post_communities.where(F.col("community").isNotNull()), "post_id"))
    return pairs.select("community", "author").distinct()


def _jaccard(shared, n_a, n_b):
    return shared / (n_a + n_b - shared)


def _count_shared(keep: Callable):
    """For each community of one block, count the commenters shared with those of another, and return what ``keep`` picks.

    ``keep(jaccard, later)`` gets the partners' Jaccard, in the order of their places, and whether they come after the
    community; it returns the positions to keep."""
    def count(asking, asked):
        import numpy as np
        import pandas as pd

        found = [(np.empty(0, dtype=np.int64),) * 3 + (np.empty(0),)]
        if len(asking) and len(asked):
            places, first, column = np.unique(asked["place"].to_numpy(), return_index=True, return_inverse=True)
            sizes = asked["n"].to_numpy()[first]
            heavy, authors = asked["heavy"].to_numpy(), asked["author_id"].to_numpy()
            holds = {author: np.bincount(group, minlength=len(places)) for author, group in pd.Series(column[heavy]).groupby(authors[heavy])}
            order = np.argsort(authors[~heavy], kind="stable")
            authors, column = authors[~heavy][order], column[~heavy][order]

            asking = asking.sort_values("place")
            mine, who, common, n_mine = (asking[c].to_numpy() for c in ("place", "author_id", "heavy", "n"))
            begin = np.searchsorted(authors, who)
            links = np.where(common, 0, np.searchsorted(authors, who, side="right") - begin)
            starts = np.flatnonzero(np.r_[True, mine[1:] != mine[:-1]])
            for lo, hi in zip(starts, np.r_[starts[1:], len(mine)], strict=True):
                shared = np.zeros(len(places), dtype=np.int64)
                upto = np.cumsum(links[lo:hi])
                cuts = np.searchsorted(upto, np.arange(PAIRS_AT_ONCE, upto[-1], PAIRS_AT_ONCE))
                for x, y in zip(np.r_[0, cuts], np.r_[cuts, hi - lo], strict=True):
                    n = links[lo + x:lo + y]
                    at = np.repeat(begin[lo + x:lo + y] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    shared += np.bincount(column[at], minlength=len(places))
                near = np.flatnonzero(shared)
                near = near[places[near] != mine[lo]]
                both = shared[near]
                for author in who[lo:hi][common[lo:hi]]:
                    if author in holds:
                        both = both + holds[author][near]
                jaccard = both / (n_mine[lo] + sizes[near] - both)
                best = keep(jaccard, places[near] > mine[lo])
                if len(best):
                    found.append((np.full(len(best), mine[lo]), places[near[best]], both[best], jaccard[best]))
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(("place_a", "place_b", "shared", "jaccard"), zip(*found, strict=True), strict=True)})
    return count


def _best(k: int):
    def keep(jaccard, later):
        import numpy as np

        if len(jaccard) <= k:
            return np.arange(len(jaccard))
        able = np.flatnonzero(jaccard >= np.partition(jaccard, -k)[-k])
        return able[np.argsort(-jaccard[able], kind="stable")][:k]
    return keep


def _at_least(threshold: float):
    def keep(jaccard, later):
        return (later & (jaccard >= threshold)).nonzero()[0]
    return keep


def _compare_blocks(members: DataFrame, authors: DataFrame, sizes: DataFrame, keep: Callable, block_communities: int) -> DataFrame:
    """``a, b, shared, jaccard`` for the pairs that ``keep`` picks among those sharing an author who isn't heavy.

    ``members`` holds ``community, author``; ``authors`` ``author, heavy`` for all that can be shared; ``sizes`` ``community, n``."""
    # Numbers stand for names: communities are numbered in the order of their names, which decides between equals.
    placed = sizes.orderBy("community").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    numbered = authors.withColumn("author_id", F.monotonically_increasing_id()).checkpoint()
    blocks = max(4, math.ceil(placed.count() / block_communities))
    rows = (members.join(numbered, "author").join(placed, "community")
            .select("place", "n", "author_id", "heavy", F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int").alias("block")).checkpoint())
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = ["place", "n", "author_id", "heavy"]
    asking = rows.select(F.col("block").alias("_q"), every.alias("_c"), *(F.col(c).alias(c) for c in columns))
    asked = rows.select(every.alias("_q"), F.col("block").alias("_c"), *(F.col(c).alias(c) for c in columns))
    # Each pair of blocks is much work on few bytes: it gets a task of its own.
    asking, asked = (side.repartition(blocks * blocks, "_q", "_c") for side in (asking, asked))
    pairs = (asking.groupBy("_q", "_c").cogroup(asked.groupBy("_q", "_c"))
             .applyInPandas(_count_shared(keep), "place_a long, place_b long, shared long, jaccard double"))
    a_names, b_names = (placed.select(F.col("place").alias(f"place_{side}"), F.col("community").alias(side)) for side in "ab")
    return pairs.join(a_names, "place_a").join(b_names, "place_b").select("a", "b", "shared", "jaccard")


def exact_overlap_topk(incidence: DataFrame, k: int = 5, heavy_degree: int | None = None,
                       block_communities: int = BLOCK_COMMUNITIES) -> DataFrame:
    """For each community, the ``k`` communities whose commenters overlap most (Jaccard
    descending, then name ascending) among those sharing at least one commenter. Authors in more than
    ``heavy_degree`` communities are heavy; by default, those in more than a sixteenth of all."""
    ensure_checkpoint_dir(incidence.sparkSession)
    members = incidence.select("community", "author").checkpoint()
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    if heavy_degree is None:
        heavy_degree = max(HEAVY_DEGREE, sizes.count() // HEAVY_SHARE)
    authors = (members.groupBy("author").agg(F.count(F.lit(1)).alias("_deg")).where("_deg > 1")
               .select("author", (F.col("_deg") > heavy_degree).alias("heavy")))
    best_light = _top_pairs(_compare_blocks(members, authors, sizes, _best(k), block_communities), k).checkpoint()
    heavy = authors.where("heavy").select("author").checkpoint()
    if heavy.isEmpty():
        return best_light
    heavy_sets = members.join(F.broadcast(heavy), "author").groupBy("community").agg(F.array_sort(F.collect_list("author")).alias("hs"))
    info = sizes.join(heavy_sets, "community", "left").select(
        "community", "n", F.coalesce("hs", F.array().cast("array<string>")).alias("hs"))

    # A pair found both ways keeps its exact count (the larger); a partial aggregate, not a sort.
    found = best_light.select(F.col("community").alias("a"), F.col("other").alias("b"), "shared", "jaccard")
    floor = best_light.where(F.col("rank") == k).select(F.col("community").alias("a"), F.col("jaccard").alias("floor"))
    either = found.unionByName(heavy_only_pairs(info, floor, k)).groupBy("a", "b").agg(
        F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard"))
    return _top_pairs(either, k)


def heavy_only_pairs(info: DataFrame, floor: DataFrame, k: int) -> DataFrame:
    """Pairs that can enter a top-k list through heavy authors alone, with the heavy part of their overlap.

    ``info`` holds each community's size ``n`` and heavy authors ``hs``; ``floor`` the Jaccard that
    a partner of ``a`` must reach, where ``a`` has ``k`` partners already. Each community meets the k + 1
    smallest of each heavy set, unless even sharing the whole set would stay below its floor."""
    ia = (info.where(F.size("hs") > 0).select(F.col("community").alias("a"), F.col("n").alias("n_a"), F.col("hs").alias("hs_a"))
          .join(floor, "a", "left"))
    reachable = lambda shared, n_b: F.col("floor").isNull() | (_jaccard(shared, F.col("n_a"), n_b) >= F.col("floor"))
    able = ia.where(reachable(F.size("hs_a"), F.size("hs_a")))
    groups = info.where(F.size("hs") > 0).withColumn(
        "_r", F.row_number().over(Window.partitionBy("hs").orderBy("n", "community")))
    best = groups.where(F.col("_r") <= k + 1).select(F.col("community").alias("b"), F.col("n").alias("n_b"),
                                                      F.col("hs").alias("hs_b"))
    # the smallest community of a set bounds what the set can offer
    set_keys = best.groupBy("hs_b").agg(F.min("n_b").alias("_least")).select("hs_b", "_least", F.explode("hs_b").alias("_x"))
    reach = (able.select("*", F.explode("hs_a").alias("_x")).join(set_keys, "_x")
             .where(reachable(F.least(F.size("hs_a"), F.size("hs_b")), F.col("_least")))
             .select("a", "n_a", "hs_a", "floor", "hs_b").distinct())
    pairs = (reach.join(best, "hs_b").where(F.col("a") != F.col("b"))
             .withColumn("shared", F.size(F.array_intersect("hs_a", "hs_b"))).where(reachable(F.col("shared"), F.col("n_b"))))
    return pairs.select("a", "b", F.col("shared").cast("long").alias("shared"), _jaccard(F.col("shared"), F.col("n_a"), F.col("n_b")).alias("jaccard"))


def _top_pairs(scored: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("a").orderBy(F.desc("jaccard"), F.asc("b"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("a").alias("community"), "rank", F.col("b").alias("other"),
                         F.col("shared").cast("long").alias("shared"), "jaccard")


def rare_commenters(members: DataFrame, threshold: float) -> DataFrame:
    """Enough of each community's rarest commenters to meet every partner of Jaccard ``threshold``.

    With commenters in one order, rarest first, two sets of that Jaccard share one of the first
    n - ceil(threshold * n) + 1 of each. The order is by communities per author, then by hash bucket; the cut is
    made on counts per bucket, so that no community is sorted whole, and takes the last bucket entirely."""
    degree = members.groupBy("author").agg(F.count(F.lit(1)).alias("_deg"))
    ordered = members.join(degree, "author").withColumn("_at", F.struct("_deg", F.pmod(F.xxhash64("author"), F.lit(1024)).alias("_h")))
    buckets = ordered.groupBy("community", "n", "_at").agg(F.count(F.lit(1)).alias("_c"))
    before = F.sum("_c").over(Window.partitionBy("community").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")
    needed = F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1
    last = buckets.withColumn("_before", before).where(F.col("_before") < needed).groupBy("community").agg(F.max("_at").alias("_last"))
    return ordered.join(last, "community").where((F.col("_at") <= F.col("_last")) & (F.col("_deg") > 1)).select("community", "n", "author")


def overlapping_pairs(incidence: DataFrame, min_commenters: int = 20, threshold: float = 0.25,
                      block_communities: int = BLOCK_COMMUNITIES) -> DataFrame:
    """All pairs of communities (each with at least ``min_commenters``) whose commenter Jaccard is at
    least ``threshold``, proposed by their rarest commenters and measured exactly. An author
    active everywhere proposes nobody unless a community has hardly any other commenters."""
    ensure_checkpoint_dir(incidence.sparkSession)
    sized = incidence.select("community", "author").checkpoint()
    sizes = sized.groupBy("community").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_commenters).checkpoint()
    members = sized.join(sizes, "community").select("community", "n", "author").checkpoint()
    proposing = rare_commenters(members, threshold).select("author").distinct().withColumn("_proposes", F.lit(True))
    authors = (members.groupBy("author").agg(F.count(F.lit(1)).alias("_deg")).where("_deg > 1").join(proposing, "author", "left")
               .select("author", F.col("_proposes").isNull().alias("heavy")))
    pairs = _compare_blocks(members.select("community", "author"), authors, sizes, _at_least(threshold), block_communities)
    return pairs.select(F.col("a").alias("community"), F.col("b").alias("other"), "jaccard")
