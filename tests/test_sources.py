"""Readers and writers: manifests, thread JSON round trips and file naming."""

import json
import os

import pytest
from pyspark.sql import functions as F

from threadlens.schemas import MANIFESTS, THREAD
from threadlens.sources.manifests import manifest_errors, manifest_names, read_manifest, require_lists, write_manifests
from threadlens.sources.threads import (bad_id_reason, read_thread_files, read_threads, write_thread_files,
                                        write_thread_lines)

# Made-up thread rows for the test, with nulls, an empty list and non-ASCII text.
THREADS = [
    ("p1", "Which café grinder? 🙂", None, 12, None, 1732000063.0, 3, "", "coffee",
     [("c1", "u7", "superb burrs", 4, 1732000123.0, "t3_p1", False), ("c2", None, None, None, None, None, None)]),
    ("p2", "t", "u", 1, "a", None, 0, None, None, []),
    ("p3", "x" * 5000, "u", 1, "a", 1.0, 0, "y", "c", None),
]


def test_manifest_names_positions_and_errors(spark):
    df = spark.createDataFrame([("s1", ["a", None, "A", "a"]), ("s2", []), ("s3", None)], MANIFESTS)
    assert [tuple(r) for r in manifest_names(df).orderBy("subject", "position").collect()] == [
        ("s1", 1, "a"), ("s1", 3, "A"), ("s1", 4, "a")]
    assert [r["subject"] for r in manifest_errors(df).collect()] == ["s3"]
    with pytest.raises(Exception):
        require_lists(df).collect()


def test_manifest_round_trip_and_replace(spark, scratch):
    df = spark.createDataFrame([("Coffee", ["a", "b"]), ("  tea ", ["c"])], MANIFESTS)
    write_manifests(df, f"{scratch}/m")
    write_manifests(df.limit(1), f"{scratch}/m")
    back = read_manifest(spark, f"{scratch}/m").collect()
    assert len(back) == 1 and len([f for f in os.listdir(f"{scratch}/m") if f.endswith(".json")]) == 1
    with open(f"{scratch}/bad.json", "w") as out:
        out.write('{"subject": "x", "all_communities": [')
    with pytest.raises(Exception):
        read_manifest(spark, f"{scratch}/bad.json").collect()


def test_json_lines_round_trip(spark, scratch):
    df = spark.createDataFrame(THREADS, THREAD)
    write_thread_lines(df, f"{scratch}/lines")
    back = read_threads(spark, f"{scratch}/lines", multiline=False)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    text = "".join(open(os.path.join(f"{scratch}/lines", f), encoding="utf-8").read()
                   for f in os.listdir(f"{scratch}/lines") if f.endswith(".json"))
    assert '"url":null' in text and "café" in text


def test_object_files_named_by_id(spark, scratch):
    df = spark.createDataFrame(THREADS, THREAD)
    write_thread_files(df, f"{scratch}/files", parallelism=2).count()
    changed = df.where(F.col("id") == "p1").withColumn("score", F.lit(99).cast("bigint"))
    write_thread_files(changed, f"{scratch}/files").count()
    assert sorted(os.listdir(f"{scratch}/files")) == ["p1.json", "p2.json", "p3.json"]
    back = {r["id"]: r for r in read_thread_files(spark, f"{scratch}/files").collect()}
    assert back["p1"]["score"] == 99 and back["p2"]["comments"] == [] and back["p3"]["comments"] is None
    assert json.load(open(f"{scratch}/files/p1.json", encoding="utf-8"))["url"] is None


def test_unnameable_ids_are_refused(spark, scratch):
    ids = spark.createDataFrame([(None,), ("",), (" ",), ("a/b",), ("a\\b",), ("ok",)], "id string")
    assert [r["r"] for r in ids.select(bad_id_reason(F.col("id")).alias("r")).collect()] == [
        "null_id", "empty_id", None, "bad_id_chars", "bad_id_chars", None]
    bad = spark.createDataFrame([THREADS[0][:0] + ("a/b",) + THREADS[0][1:]], THREAD)
    with pytest.raises(Exception):
        write_thread_files(bad, f"{scratch}/files").count()
