"""Operators on small rows built here, including odd rows, checked against brute force."""

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadlens.operators import activity as act
from threadlens.operators import discovery as disc
from threadlens.operators.dedupe import current_comments, current_posts
from threadlens.operators.merge import merge_by_key
from threadlens.operators.dedupe import post_version_order
from threadlens.operators.overlap import exact_overlap_topk
from threadlens.operators.sketches import discrete_quantiles, heavy_hitters
from threadlens.operators.textsearch import contains_join
from threadlens.operators.threads import build_threads
from threadlens.schemas import COMMUNITIES, RAW_COMMENTS, RAW_POSTS, TOPICS

AS_OF = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
NOW = AS_OF.timestamp()
DAY = 86400.0


def post(id, community, created, num_comments=0, score=0, author="a", title="t"):
    return (id, title, "u", score, author, created, num_comments, "", community)


def comment(id, post_id, parent, author="x", body="b", score=0, created=0.0):
    return (id, post_id, author, body, score, created, parent, False)


def test_min_subscribers_and_quality_boundaries(spark):
    rows = [("a", "", "x" * 51, 5001, None), ("b", "", "x" * 50, 5001, None), ("c", "", "x" * 51, 5000, None),
            ("d", "", None, 9999, None), ("e", "", "x" * 60, None, None), ("f", "", "x", 4999, None)]
    cat = spark.createDataFrame(rows, COMMUNITIES)
    assert sorted(r[0] for r in disc.filter_min_subscribers(cat).collect()) == ["a", "b", "c", "d"]
    assert [r[0] for r in disc.quality_communities(cat).collect()] == ["a"]


def test_activity_examples(spark):
    posts = spark.createDataFrame([post("p1", "one", NOW - 3 * DAY),
                                   post("q1", "three", NOW - 1 * DAY), post("q2", "three", NOW - 2 * DAY),
                                   post("q3", "three", NOW - 7 * DAY), post("late", "three", NOW + DAY)], RAW_POSTS)
    cat = spark.createDataFrame([("one",), ("three",), ("none",)], "display_name string")
    recent = act.recent_posts(act.dated_posts(posts, AS_OF), 10)
    got = {r["display_name"]: (r["posts_used"], r["activity"]) for r in act.activity_score(cat, recent, AS_OF).collect()}
    assert got["one"] == (1, pytest.approx(0.25))
    assert got["three"] == (3, pytest.approx(0.375))
    assert got["none"] == (0, 0.0)
    gaps = act.post_gaps(recent).where("community = 'three'").orderBy("rank").collect()
    assert [g["gap_seconds"] for g in gaps] == [DAY, 5 * DAY, None]


def test_assembly_limit_counts_bad_ids(spark):
    rows = [post(f"p{i:03d}", "c", 1000.0 + i) for i in range(100)] + [post("", "c", 5000.0)]
    posts = spark.createDataFrame(rows, RAW_POSTS)
    comments = spark.createDataFrame([comment("k1", "p099", "t3_p099", author=None, created=2.0),
                                      comment("k0", "p099", "t3_p099", created=1.0)], RAW_COMMENTS)
    threads = build_threads(posts, comments, spark.createDataFrame([("c",)], "community string"), 100)
    got = {r["id"]: r for r in threads.collect()}
    assert len(got) == 99 and "p000" not in got and "" not in got
    assert [c["id"] for c in got["p099"]["comments"]] == ["k0", "k1"]
    assert got["p099"]["comments"][1]["author"] == "[deleted]"
    assert got["p098"]["comments"] == [] and got["p098"]["author"] == "a"


def test_dedupe_picks_versions(spark):
    posts = spark.createDataFrame([post("a", "c", 1.0, 1, 5), post("a", "c", 1.0, 2, 1), post("a", "c", 1.0, 2, 3),
                                   post(None, "c", 1.0), post(None, "c", 1.0), post("", "c", 1.0)], RAW_POSTS)
    assert [(r["num_comments"], r["score"]) for r in current_posts(posts).collect()] == [(2, 3)]
    assert current_posts(posts, keep_empty_id=True, keep_null_id=True).count() == 4
    comments = spark.createDataFrame([comment("c", "p", "t3_p", body="old", score=1),
                                      comment("c", "p", "t3_p", body="EDIT: new", score=2),
                                      comment(None, "p", "t3_p")], RAW_COMMENTS)
    assert [r["body"] for r in current_comments(comments).collect()] == ["EDIT: new"]


def test_merge_is_order_free_and_idempotent(spark):
    rows = [post("a", "c", 1.0, 1, 5), post("a", "c", 1.0, 2, 1), post("b", "c", 2.0, 0, 0), post("b", "d", 2.0, 0, 0)]
    df = spark.createDataFrame(rows, RAW_POSTS)
    first, second = df.limit(2), df.subtract(df.limit(2))
    one = merge_by_key(merge_by_key(None, first, ["id"], post_version_order()), second, ["id"], post_version_order())
    two = merge_by_key(merge_by_key(None, second, ["id"], post_version_order()), first, ["id"], post_version_order())
    again = merge_by_key(one, df, ["id"], post_version_order())
    key = lambda d: sorted(map(tuple, d.collect()))
    assert key(one) == key(two) == key(again)
    assert len(key(one)) == 2 and [r for r in key(one) if r[0] == "b"][0][8] == "c"


def _brute_contains(texts, patterns):
    return {(t, p) for t in texts for p in patterns if t is not None and p is not None and p.lower() in t.lower()}


def test_contains_join_gram_path_equals_broadcast(spark):
    texts = ["GearTalk", "old gear", "Ab", "a", "", None, "ÉLECTRO shop", "café au lait", "xx  Gardening  yy", "zzzz"]
    patterns = ["gear", "a", "ab", "", "électro", "CAFÉ", "  gardening ", "zz", "zzzzz", None, "old gear"]
    t = spark.createDataFrame([(x,) for x in texts], "text string")
    p = spark.createDataFrame([(x,) for x in patterns], "pattern string")
    want = _brute_contains(texts, patterns)
    small = contains_join(t, F.col("text"), p, F.col("pattern"))
    grams = contains_join(t, F.col("text"), p, F.col("pattern"), max_broadcast_rows=0)
    assert {(r["text"], r["pattern"]) for r in small.collect()} == want
    assert {(r["text"], r["pattern"]) for r in grams.collect()} == want
    assert grams.count() == len(want)


def test_fallback_when_only_name_hit_is_small(spark):
    vec = [1.0, 0.0]
    cat = spark.createDataFrame([("CoffeeHub", "", "", 4999, vec), ("beans", "coffee talk", "", 6000, vec),
                                 ("TeaHub", "", "", 7000, vec), ("tea_two", "", "", 7000, None)], COMMUNITIES)
    topics = spark.createDataFrame([("coffee", vec), ("tea", vec), ("tea", vec), ("nothing", vec), ("tea", None)], TOPICS)
    got = {(r["topic"], r["display_name"], r["source"]) for r in disc.search_with_fallback(cat, topics).collect()}
    assert got == {("coffee", "beans", "text"), ("tea", "TeaHub", "name")}


def test_top_k_per_category_not_overall(spark):
    vec = [1.0, 0.0]
    rows = [(f"meme{i:02d}", "", "", 10000 + i, vec) for i in range(20)] + [(f"news{i}", "", "", 10000, vec) for i in range(3)]
    cat = spark.createDataFrame(rows, COMMUNITIES)
    topics = spark.createDataFrame([("e", vec)], TOPICS)
    ranked = disc.find_communities(cat, topics).collect()
    by_cat = {}
    for r in ranked:
        by_cat.setdefault(r["category"], []).append(r)
    assert len(by_cat["memes"]) == 15 and len(by_cat["news"]) == 3
    assert [r["display_name"] for r in sorted(by_cat["memes"], key=lambda r: r["rank"])][:2] == ["meme19", "meme18"]


def _brute_depths(comments):
    parents = {}
    for c in comments:
        parents[c[0]] = c[6]
    out = {}
    for cid in parents:
        seen, node, depth = set(), cid, 0
        while True:
            ref = parents[node]
            depth += 1
            if ref is None:
                out[cid] = (None, None)
                break
            if ref.startswith("t3_"):
                out[cid] = (depth, ref[3:])
                break
            if not ref.startswith("t1_") or ref[3:] not in parents or ref[3:] in seen or ref[3:] == node:
                out[cid] = (None, None)
                break
            seen.add(node)
            node = ref[3:]
    return out


def _brute_overlap(pairs, k):
    sets = {}
    for c, a in pairs:
        sets.setdefault(c, set()).add(a)
    out = {}
    for a in sets:
        cands = []
        for b in sets:
            shared = len(sets[a] & sets[b])
            if b != a and shared:
                cands.append((-shared / (len(sets[a]) + len(sets[b]) - shared), b, shared))
        out[a] = [(b, s) for _, b, s in sorted(cands)[:k]]
    return out


@pytest.mark.parametrize("heavy_degree", [2, 4, 1000])
def test_exact_overlap_heavy_split_matches_brute_force(spark, heavy_degree):
    rng = random.Random(heavy_degree)
    communities = [f"c{i:02d}" for i in range(25)]
    pairs = {(c, "bot") for c in communities} | {(c, "mod") for c in communities[::2]}
    for c in communities:
        for _ in range(rng.randrange(1, 8)):
            pairs.add((c, f"u{rng.randrange(30)}"))
    df = spark.createDataFrame(sorted(pairs), "community string, author string")
    got = {}
    for r in exact_overlap_topk(df, 5, heavy_degree).orderBy("community", "rank").collect():
        got.setdefault(r["community"], []).append((r["other"], r["shared"]))
    assert got == _brute_overlap(sorted(pairs), 5)


def test_heavy_hitters_error_bound(spark):
    rng = random.Random(5)
    values = ["bot"] * 3000 + ["x"] * 800 + [f"u{rng.randrange(5000)}" for _ in range(20000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "author string").repartition(4)
    tracked = 500
    est = {r["item"]: r["count"] for r in heavy_hitters(df, "author", 20, tracked).collect()}
    true = {}
    for v in values:
        true[v] = true.get(v, 0) + 1
    bound = 2.7 * len(values) / tracked
    assert len(est) <= 20 and all(abs(true[k] - n) <= bound for k, n in est.items())
    assert {"bot", "x"} <= set(est)


def test_discrete_quantiles(spark):
    scores = [(g, s) for g in ("a", "b") for s in ([1] * 50 + [2] * 40 + [100] * 10 if g == "a" else [-5])]
    counts = spark.createDataFrame(scores, "g string, score bigint").groupBy("g", "score").agg(F.count(F.lit(1)).alias("w"))
    got = {r["g"]: (r["_n"], r["p50"], r["p90"], r["p99"]) for r in
           discrete_quantiles(counts, "g", "score", "w", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    assert got == {"a": (100, 1, 2, 100), "b": (1, -5, -5, -5)}


def test_overlapping_pairs_are_all_found(spark):
    from threadlens.operators.overlap import overlapping_pairs, rare_commenters

    rng = random.Random(11)
    sets = {}
    # Pairs of communities built with a chosen overlap, plus a bot in every community.
    for n, target in enumerate([0.6, 0.45, 0.35, 0.3, 0.25, 0.15, 0.05]):
        size = 40
        shared = round(2 * size * target / (1 + target))
        common = [f"s{n}_{i}" for i in range(shared)]
        sets[f"a{n}"] = set(common + [f"a{n}_{i}" for i in range(size - shared)] + ["bot"])
        sets[f"b{n}"] = set(common + [f"b{n}_{i}" for i in range(size - shared)] + ["bot"])
    for n in range(10):
        sets[f"noise{n}"] = {f"u{rng.randrange(400)}" for _ in range(30)} | {"bot"}
    sets["tiny"] = {"x", "y", "bot"}
    pairs = [(c, a) for c, members in sets.items() for a in members]
    df = spark.createDataFrame(pairs, "community string, author string")
    got = {(r["community"], r["other"]): r["jaccard"] for r in overlapping_pairs(df).collect()}

    def exact(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    names = sorted(c for c in sets if len(sets[c]) >= 20)
    strong = {(a, b) for a in names for b in names if a < b and exact(a, b) >= 0.3}
    assert strong and strong <= set(got)
    assert got == {(a, b): exact(a, b) for a in names for b in names if a < b and exact(a, b) >= 0.25}
    rare = rare_commenters(df.join(df.groupBy("community").agg(F.count("*").alias("n")), "community"), 0.25)
    assert "bot" not in {r["author"] for r in rare.where("n >= 20").collect()}


def test_few_pairs_are_formed_through_heavy_authors(spark):
    """Made-up moderators in ever different sets of 60 communities that all have five close partners."""
    from threadlens.operators.overlap import heavy_only_pairs

    info = spark.createDataFrame([(f"c{i:02d}", 100, [f"mod{j}" for j in range(7) if i >> j & 1]) for i in range(1, 61)],
                                 "community string, n long, hs array<string>")
    floor = info.select(F.col("community").alias("a"), F.lit(0.2).alias("floor"))
    assert heavy_only_pairs(info, floor.limit(0), 5).count() > 2000
    assert heavy_only_pairs(info, floor, 5).count() == 0


def _brute_neighbours(rows, k):
    import numpy as np

    usable = [(n, np.array(v, dtype=np.float64)) for n, v in rows if v is not None and np.linalg.norm(v) > 0]
    out = {}
    for name, vec in usable:
        scored = []
        for other, ov in usable:
            if other != name and len(ov) == len(vec):
                scored.append((-float(vec @ ov / (np.linalg.norm(vec) * np.linalg.norm(ov))), other))
        out[name] = [o for _, o in sorted(scored)[:k]]
    return out


def test_exact_neighbours_blocks_and_ties(spark):
    from threadlens.operators.similarity import exact_neighbours

    rng = random.Random(2)
    rows = [(f"c{i:02d}", [rng.uniform(-1, 1) for _ in range(8)]) for i in range(40)]
    rows += [("dup_a", rows[0][1]), ("dup_b", rows[0][1]), ("zero", [0.0] * 8), ("none", None),
             ("short1", [1.0, 2.0]), ("short2", [2.0, 1.0])]
    df = spark.createDataFrame(rows, COMMUNITIES.fields[0].simpleString() + ", embedding array<float>")
    want = _brute_neighbours([(n, None if v is None else [float(x) for x in v]) for n, v in rows], 10)
    for block_rows in (7, 100000):
        got = {}
        for r in exact_neighbours(df, 10, block_rows=block_rows).orderBy("display_name", "rank").collect():
            got.setdefault(r["display_name"], []).append(r["other"])
        assert got == {n: o for n, o in want.items() if o}


def test_only_the_best_partners_leave_a_block(spark):
    from threadlens.operators import overlap

    pairs = [(f"c{i:03d}", f"u{j}") for i in range(120) for j in range(12) if (i * 7 + j * 5) % 11 < 6]
    df = spark.createDataFrame(pairs, "community string, author string")
    sizes = df.groupBy("community").agg(F.count("*").alias("n"))
    authors = df.select("author").distinct().withColumn("heavy", F.lit(False))
    compared = overlap._compare_blocks(df, authors, sizes, overlap._best(3), 20)
    assert compared.groupBy("a").count().agg(F.max("count")).first()[0] <= 3 * 6  # of 119 partners, three from each of six blocks
    got = {}
    for r in exact_overlap_topk(df, 3, block_communities=20).orderBy("community", "rank").collect():
        got.setdefault(r["community"], []).append((r["other"], r["shared"]))
    assert got == _brute_overlap(pairs, 3)
