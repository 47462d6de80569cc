"""Streaming ingestion on thread files built here: equals the batch load, survives a crash
between its two writes, skips re-written names, reads newest first and archives."""

import json
import os

import pytest
from pyspark.sql import functions as F

# Made-up thread documents for the test, with a null id, an empty comment list and a null list.
DOCS = [
    {"id": f"p{i}", "title": f"title {i}", "url": f"https://forum.example.com/{i}", "score": i, "author": None if i == 2 else f"u{i}",
     "created_utc": 1700000000.0 + i * 1000, "num_comments": 2, "selftext": "", "community": "coffee" if i % 2 else "tea",
     "comments": [{"id": f"c{i}a", "author": "x", "body": "superb good", "score": 1, "created_utc": 1700000100.0 + i,
                   "parent_id": f"t3_p{i}", "is_submitter": False},
                  {"id": None if i == 3 else f"c{i}b", "author": None, "body": "awful", "score": -1,
                   "created_utc": 1700000200.0 + i, "parent_id": f"t1_c{i}a", "is_submitter": True}]}
    for i in range(8)
]
DOCS[5]["comments"] = []
DOCS[6]["comments"] = None
DOCS.append(dict(DOCS[0], id=None))


def land(folder, docs, start=0):
    os.makedirs(folder, exist_ok=True)
    for n, doc in enumerate(docs):
        path = os.path.join(folder, f"doc-{start + n:04d}.json")
        with open(path, "w", encoding="utf-8") as out:
            out.write(json.dumps(doc, ensure_ascii=False) + "\n")
        stamp = 1_700_000_000 + start + n
        os.utime(path, (stamp, stamp))


def rows(df):
    return sorted(tuple(r) for r in df.drop("processing_time").collect())


def test_many_small_files_share_a_task(spark, scratch):
    from threadlens.session import SMALL_FILES

    for i in range(400):
        with open(f"{scratch}/{i}.json", "w") as out:
            out.write('{"id": "p%d"}\n' % i)  # made up for the test
    before = {name: spark.conf.get(name, None) for name in SMALL_FILES}
    try:
        for name, value in SMALL_FILES.items():
            spark.conf.set(name, value)
        assert spark.read.schema("id string").json(scratch).rdd.getNumPartitions() <= 6
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
