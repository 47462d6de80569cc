"""Approximate jobs stay within their stated error against exact answers computed here."""

import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from threadlens.operators import similarity
from threadlens.plans import approximate, sentiment_reports


def duck_rows(path, sql):
    con = duckdb.connect()
    for t in ("raw_posts", "raw_comments", "communities"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con.sql(sql).fetchall()


def test_distinct_commenters_error(spark, sf01):
    exact = dict(duck_rows(sf01, """
        SELECT p.community, count(DISTINCT c.author) FROM raw_comments c
        JOIN (SELECT DISTINCT id, community FROM raw_posts WHERE id IS NOT NULL AND community IS NOT NULL) p ON c.post_id = p.id
        WHERE c.author IS NOT NULL GROUP BY 1"""))
    got = {r["community"]: r["commenters"] for r in approximate.approx_distinct_commenters(spark, sf01).collect()}
    assert set(got) == set(exact)
    errors = [(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(abs(e) for e in errors) <= 0.15
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.05


def test_score_quantiles_rank_condition(spark, sf01):
    rows = duck_rows(sf01, """
        WITH c AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC,
                   post_id NULLS FIRST, author NULLS FIRST, body NULLS FIRST, created_utc NULLS FIRST,
                   parent_id NULLS FIRST, is_submitter NULLS FIRST) _rn FROM raw_comments WHERE id IS NOT NULL) WHERE _rn = 1),
        p AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY num_comments DESC, score DESC,
                   title NULLS FIRST, url NULLS FIRST, author NULLS FIRST, created_utc NULLS FIRST, selftext NULLS FIRST,
                   community NULLS FIRST) _rn FROM raw_posts WHERE id IS NOT NULL AND id <> '') WHERE _rn = 1)
        SELECT p.community, c.score FROM c JOIN p ON c.post_id = p.id WHERE p.community IS NOT NULL""")
    scores = {}
    for community, score in rows:
        scores.setdefault(community, []).append(score)
    got = {r["community"]: r for r in approximate.approx_comment_score_quantiles(spark, sf01).collect()}
    assert set(got) == set(scores)
    for community, values in scores.items():
        n = len(values)
        assert got[community]["comments"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[community][col]
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_top_commenters_bounds(spark, sf01):
    counts = Counter(a for (a,) in duck_rows(sf01, "SELECT author FROM raw_comments WHERE author IS NOT NULL"))
    total = sum(counts.values())
    got = approximate.approx_top_commenters(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 20
    for r in got:
        assert abs(r["comments"] - counts[r["author"]]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    returned = {r["author"] for r in got}
    assert all(a in returned for a, c in counts.items() if c > twentieth + 0.002 * total)


def test_approximate_neighbours_recall(spark, sf01):
    exact = {}
    for r in approximate.similar_communities(spark, sf01).collect():
        exact.setdefault(r["display_name"], []).append(r["similarity"])
    got = {}
    for r in approximate.approx_similar_communities(spark, sf01).collect():
        got.setdefault(r["display_name"], []).append((r["other"], r["similarity"]))
    recalls = []
    for name, sims in exact.items():
        tenth = min(sims)
        mine = got.get(name, [])
        assert len({o for o, _ in mine}) == len(mine) and all(o != name for o, _ in mine)
        recalls.append(sum(s >= tenth - 1e-9 for _, s in mine) / len(sims))
    assert sum(recalls) / len(recalls) >= 0.9


def test_approximate_overlap_bounds(spark, sf01):
    exact = duck_rows(sf01, """
        WITH g AS (SELECT DISTINCT id AS post_id, community FROM raw_posts WHERE id IS NOT NULL AND community IS NOT NULL),
        inc AS (SELECT DISTINCT g.community, c.author FROM raw_comments c JOIN g ON c.post_id = g.post_id WHERE c.author IS NOT NULL),
        n AS (SELECT community, count(*) AS n FROM inc GROUP BY 1 HAVING count(*) >= 20),
        i AS (SELECT inc.* FROM inc JOIN n USING (community)),
        s AS (SELECT a.community AS a, b.community AS b, count(*) AS shared FROM i a JOIN i b
              ON a.author = b.author AND a.community < b.community GROUP BY ALL)
        SELECT a, b, shared / (na.n + nb.n - shared) FROM s JOIN n na ON na.community = a JOIN n nb ON nb.community = b""")
    jac = {(a, b): j for a, b, j in exact}
    got = {(r["community"], r["other"]): r["jaccard"] for r in approximate.approx_community_overlap(spark, sf01).collect()}
    assert all(k in got for k, j in jac.items() if j >= 0.3)
    assert all(jac.get(k, 0.0) >= 0.2 and abs(v - jac[k]) <= 0.05 for k, v in got.items())


def test_sampled_share_error(spark, sf01):
    labelled = sentiment_reports.labelled_comments(spark, sf01).groupBy("sentiment").count().collect()
    n = sum(r["count"] for r in labelled)
    exact = {r["sentiment"]: r["count"] / n for r in labelled}
    got = sentiment_reports.sampled_sentiment_share(spark, sf01).collect()
    assert abs(sum(r["share"] for r in got) - 1.0) < 1e-9
    for r in got:
        p = exact[r["sentiment"]]
        assert abs(r["share"] - p) <= 4 * math.sqrt(p * (1 - p) / (0.05 * n)) + 0.01
    again = sorted(map(tuple, sentiment_reports.sampled_sentiment_share(spark, sf01).collect()))
    assert again == sorted(map(tuple, got))


def test_equal_vectors_are_ranked_by_name():
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(700, 64)).astype("float32")
    vectors[:300] = vectors[0]
    names = [f"n{i * 7919 % 100003}" for i in range(700)]
    rows = pd.DataFrame({"display_name": names, "embedding": list(vectors)})
    found = similarity._topk_kernel(10)(rows, rows).groupby("display_name")["other"].agg(list)
    equal = sorted(names[:300])
    assert all(found[name] == [other for other in equal if other != name][:10] for name in equal)
    units = vectors / np.linalg.norm(vectors.astype("float64"), axis=1, keepdims=True)
    for i in range(300, 700, 40):
        scores = np.round(units @ units[i], 12)
        assert found[names[i]] == [names[j] for j in sorted(range(700), key=lambda j: (-scores[j], names[j])) if j != i][:10]


def test_vectors_are_shuffled_once_for_approximate_neighbours(spark):
    draw = np.random.default_rng(2)
    rows = spark.createDataFrame([(f"c{i}", draw.normal(size=8).tolist()) for i in range(60)], "display_name string, embedding array<float>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        assert "SortMergeJoin" not in similarity.approximate_neighbours(rows)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
