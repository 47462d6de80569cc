"""Common lines, spelling variants and periodic runs against brute-force versions, on small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from threadlens.llm import line_dedup, perfect_hash, periodic, spelling
from threadlens.llm.tables import stored

SCHEMA = "doc_id long, text string, word string, n_lines string, runs int"


def frame(spark, texts):
    """Documents whose other columns have the names of results."""
    return spark.createDataFrame([(*row, "x", "y", 1) for row in texts], SCHEMA).repartition(3)


def test_perfect_hash_numbers_every_key():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64))
    shards = (keys % np.uint64(3)).astype(int)
    built = [perfect_hash.build(keys[shards == shard]) for shard in range(3)]
    table = perfect_hash.PerfectHash([sizes for sizes, _ in built], [words for _, words in built])
    numbers = table.numbers(keys, shards)
    assert sorted(numbers) == list(range(len(keys)))
    assert (numbers[shards == 0] < (shards == 0).sum()).all()
    assert sum(len(words) for _, words in built) * 64 < 5 * len(keys)


def plain_lines(rows, least_chars, least_docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    held, last = Counter(), {}
    for doc_id, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            held[line] += 1
            last[line] = max(last.get(line, -1), -1 if doc_id is None else doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if len(key(line)) < least_chars or held[key(line)] < least_docs or last[key(line)] == (-1 if doc_id is None else doc_id)]
        yield doc_id, "\n".join(left), len(lines), len(lines) - len(left)


@pytest.fixture(scope="module")
def lined():
    """Texts of shared and own lines, with blank edges, other case, repeats and odd values."""
    draw = random.Random(3)
    pool = [f"{draw.choice(['Sign up', 'ÉTÉ Ö', 'öööö'])} {i} " + "ab c" * draw.randint(0, 4) for i in range(60)]
    texts = ["\n".join(draw.choice(["", " ", "\t"]) + draw.choice([str, str.upper])(draw.choice(pool)) + draw.choice(["", "\r"]) for _ in range(draw.randint(1, 12))) for _ in range(150)]
    rows = [(i, text) for i, text in enumerate(texts)]
    return [*rows, (900, None), (901, ""), (902, "\n"), (903, "only\n" * 3), rows[5], (None, texts[3]), (None, texts[4]), (7, texts[8]), (904, "long line " * 20_000)]


def test_common_lines(spark, lined):
    got = line_dedup.drop_common_lines(frame(spark, lined), 12, 5)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert Counter(map(tuple, got.collect())) == Counter(plain_lines(lined, 12, 5))
    assert line_dedup.drop_common_lines(frame(spark, []), 12, 5).count() == 0


def test_lines_held_without_any_id_stay(spark):
    rows = [(None, "the same long line in every text")] * 6
    assert {r.n_dropped for r in line_dedup.drop_common_lines(frame(spark, rows), 10, 5).collect()} == {0}


def test_an_index_of_many_shards_is_used_in_rounds(spark, lined, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    monkeypatch.setattr(line_dedup, "ROUND_SHARDS", 3)
    assert Counter(map(tuple, line_dedup.drop_common_lines(frame(spark, lined), 12, 5).collect())) == Counter(plain_lines(lined, 12, 5))


def plain_runs(said):
    """Every stretch with a period that no neighbour extends, by trying all periods at all places."""
    runs = {}
    for q in range(1, len(said) // 4 + 1):
        i = q
        while i < len(said):
            start = i - q
            while i < len(said) and said[i] == said[i - q]:
                i += 1
            if i - start >= max(6, 4 * q):
                runs.setdefault((start, i - start), q)  # a larger period of the same stretch isn't its smallest
            i += 1
    return sorted((start, length, q) for (start, length), q in runs.items())


def test_periodic_runs(spark):
    draw, texts = random.Random(4), [None, "", " \n", "a", "a " * 5, "a " * 6, "b\x0bb\tb b\nb  b c", "no run here at all", "a b " * 30_000]
    for _ in range(250):  # few different words, so that runs meet, overlap and nest
        said = []
        while len(said) < draw.randint(0, 120):
            block = [draw.choice("abcd") for _ in range(draw.randint(1, 9))]
            said += block * draw.choice([1, 1, 4, 5, 9]) + block[:draw.randint(0, len(block))]
        texts.append(" ".join(said))
    got = {r.doc_id: r for r in periodic.periodic_runs(frame(spark, list(enumerate(texts)))).collect()}
    found = 0
    for i, text in enumerate(texts):
        said = (text or "").split()
        runs = plain_runs(said) if len(said) < 1000 else [(0, len(said), 2)]
        kept = [word for at, word in enumerate(said) if not any(start + q <= at < start + length for start, length, q in runs)]
        assert [tuple(run) for run in got[i].runs] == runs and got[i].collapsed == " ".join(kept) and got[i].n_words == len(said)
        found += len(runs)
    assert found > 300
    assert periodic.periodic_runs(frame(spark, [])).count() == 0


def near(a, b):
    """Whether one letter inserted, deleted or replaced makes ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[at + (len(a) == len(b)):] == long[at + 1:]


def test_spelling_variants(spark):
    draw, said = random.Random(6), []
    for _ in range(60):
        word = "".join(draw.choice("abcéß") for _ in range(draw.randint(7, 26)))
        said += [word] * draw.choice([1, 20, 20, 300])
        for _ in range(draw.randint(1, 8)):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", word[at] * 2, "zz"[:1]]) + word[at + 1:]
            said += [word] * draw.choice([1, 2, 2, 30, 200])
    said += ["chained"] * 2 + ["chainned"] * 20 + ["chainnned"] * 250  # two steps to the root
    said += ["aaaaaaa"] * 40 + ["aaaaaaaa"] * 4 + ["ABCDEFGH"] * 2 + ["abcdefg"] * 20 + ["bbcdefg"] * 20 + ["abcdefgx"] * 2 + ["É" * 5000] * 2 + ["short"] * 50
    draw.shuffle(said)
    texts = [(i, ", ".join(said[i::40])) for i in range(40)] + [(None, None), (1, ""), (2, "12 !")]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in said)
    words = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    around = {word: sorted((-m, other) for other, m in words.items() if near(word, other)) for word in words}
    form = {word: found[0][1] for word, found in around.items() if found and -found[0][0] >= 10 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling.spelling_variants(frame(spark, texts))
    assert {tuple(r) for r in got.collect()} == {(word, form.get(word), root(word), n, len(around[word]), words.get(form.get(word))) for word, n in words.items()}
    assert got.count() == len(words) and len(form) > 40 and any(form.get(f) for f in form.values())
    assert spelling.spelling_variants(frame(spark, [])).count() == 0


def test_pieces_of_words_are_not_broadcast(spark):
    words = stored(spark.createDataFrame([("kettles", 30), ("ketles", 2), ("kettless", 2)], "word string, n long"), "spelling")
    near = spelling.near_words(words, 6)
    assert near.count() == 4
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
