"""All stages of the corpus pipeline in turn, on small made-up tables."""

import os
import random

import corpus_pipeline

WORDS = ["stone", "river", "cloud", "field", "grass", "light", "house", "window", "letter", "winter", "garden", "summer"]


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


def test_pipeline_keeps_one_clean_copy_of_good_texts(spark, scratch):
    """The address is made up."""
    texts = {i: prose(i) for i in range(40)}
    texts |= {i: "### $$$ " * 60 + prose(i, 5) for i in range(40, 80)}  # of low quality
    texts |= {100: texts[0].replace(" ", "  "), 101: texts[1] + " more", 102: prose(102) + " write to ann@host.example now", 103: None, 104: prose(104, 5000)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    docs, left = spark.read.parquet(os.path.join(scratch, "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        left[name] = {row.doc_id: row.text for row in docs.collect()}
    assert not set(range(40, 80)) & set(left["quality classifier"]) and set(range(40)) <= set(left["quality classifier"])
    assert 0 not in left["exact dedup"] and 100 in left["exact dedup"]
    assert len({1, 101} & set(left["near-duplicate join"])) == 1
    assert left["personal data"][102].endswith("write to [email] now")
    placed = corpus_pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in placed} == set(left["personal data"])
    assert max(row.offset + row.length for row in placed) <= 2048 and sum(row.doc_id == 104 for row in placed) > 1
