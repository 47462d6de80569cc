"""The attention model against plain attention over every word in turn, and the jobs that use it."""

import random
import re

import numpy as np
import pytest

from threadlens.functions.sentiment import NEUTRAL, NEUTRE
from threadlens.operators import attention
from threadlens.plans import models
from threadlens.sources.tables import read_table


@pytest.fixture(scope="module")
def weights(spark, sf001):
    return models.text_model(spark, sf001)


def plain_vector(weights, text):
    """One row per word of the text, in reading order."""
    number = {word: i for i, word in enumerate(weights["words"])}
    said = [number[word] for word in re.findall(r"[^\W\d_]+", (text or "").lower()) if word in number]
    if not said:
        return None
    m = {name: np.array(weights[name]) for name in ("vectors", "query", "key", "value", "hidden", "output")}
    x = m["vectors"][said]
    scores = np.exp((x @ m["query"]) @ (x @ m["key"]).T / np.sqrt(x.shape[1]))
    h = x + scores / scores.sum(1, keepdims=True) @ (x @ m["value"])
    return (h + np.maximum(h @ m["hidden"], 0) @ m["output"]).mean(0)


def test_vectors_equal_plain_attention(weights, monkeypatch):
    draw = random.Random(1)
    texts = [None, "", "zzz 12", *(" ".join(draw.choice(weights["words"] + ["zzz", "!", "7"]) for _ in range(draw.randint(1, 200))) for _ in range(200))]
    for cells in (attention.CELLS, 500):  # in one block, and in many
        monkeypatch.setattr(attention, "CELLS", cells)
        for text, vector in zip(texts, attention.AttentionModel(weights).encode(texts), strict=True):
            plain = plain_vector(weights, text)
            assert np.isnan(vector).all() if plain is None else np.allclose(vector, plain, rtol=0, atol=1e-12)


def test_word_order_and_length_do_not_matter(weights):
    model, said = attention.AttentionModel(weights), weights["words"][:50] * 20_000
    shuffled = random.Random(2).sample(said, len(said))
    one, two = (model.encode([" ".join(words)]) for words in (said, shuffled))
    assert np.array_equal(one, two)


def test_comments_are_labelled_by_the_stored_model(spark, sf001, weights):
    labelled = models.model_sentiment_labels(spark, sf001)
    assert labelled.columns == ["id", "post_id", "sentiment", "model"]
    bodies = sorted((r["id"], r["body"]) for r in read_table(spark, sf001, "raw_comments").select("id", "body").collect() if r["body"] is not None)
    want = []
    for comment, body in bodies:
        vector = plain_vector(weights, body[:512])
        if vector is None:
            want.append((comment, NEUTRE if body else NEUTRAL))
            continue
        chance = np.exp(vector @ np.array(weights["classes"]))
        chance /= chance.sum()
        side = "positif" if chance[1] > chance[0] else "négatif"
        want.append((comment, f"très {side}" if chance.max() > 0.8 else side))
    ids = {comment for comment, _ in bodies}
    got = [(r["id"], r["sentiment"]) for r in labelled.join(read_table(spark, sf001, "raw_comments").where("body is null").select("id").distinct(), "id", "left_anti").collect()]
    alone = ids - {r["id"] for r in read_table(spark, sf001, "raw_comments").where("body is null").select("id").collect()}
    assert sorted(got) == sorted(row for row in want if row[0] in alone)
    assert len({sentiment for _, sentiment in got}) > 3


def test_discovery_from_text(spark, sf001, weights):
    found = models.discover_communities_from_text(spark, sf001).collect()
    profile = {r["display_name"]: r for r in read_table(spark, sf001, "communities").collect()}
    topics = {r["topic"] for r in read_table(spark, sf001, "topics").collect()}
    best: dict = {}
    for topic in topics:
        vector = plain_vector(weights, topic)
        for source in ("name", "text"):
            for name, row in profile.items():
                text = " ".join(part for part in (name, row["title"], row["public_description"]) if part is not None)
                other = plain_vector(weights, text)
                if vector is not None and other is not None and (row["subscribers"] or 0) >= 5000 and topic.lower() in (name if source == "name" else text).lower():
                    cosine = vector @ other / np.linalg.norm(vector) / np.linalg.norm(other)
                    best[topic, name] = (source, 0.7 * cosine + 0.3 * min(1, row["subscribers"] / 1e6))
            if any(t == topic for t, _ in best):
                break
    assert found and {(r["topic"], r["display_name"]) for r in found} <= set(best)
    assert all(r["source"] == best[r["topic"], r["display_name"]][0] and abs(r["score"] - best[r["topic"], r["display_name"]][1]) < 1e-9 for r in found)
    groups: dict = {}
    for r in found:
        groups.setdefault((r["topic"], r["category"]), []).append(r)
    assert all([r["rank"] for r in sorted(rows, key=lambda r: -r["score"])] == list(range(1, len(rows) + 1)) for rows in groups.values())
    assert {topic for topic, _ in groups} == {topic for topic, _ in best}
