"""The corpus operators against plain readings of what they promise, on small texts made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from threadlens.llm import byte_bpe, compression, exact_dedup, near_duplicates, packing, pii, quality, repeats, sharding, url_filters

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ba", "lo", "mi", "sté", "ru", "Na", "ching", "tor", "ve", "qu", "xi", "zeph", "ond", "wy", "fra", "gle", "up", "ik", "Jo", "dd"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, a shared passage, odd values and a repeated row."""
    passage = " ".join(words(1, 70))
    texts = [" ".join(words(i, 150)) for i in range(2, 10)]
    near = texts[0].split(" ")
    near[70] = "changed"
    texts += [texts[0], texts[0].replace(" ", "  "), " ".join(near), passage + " " + texts[1], texts[2] + "\n" + passage, "De " * 300,
              "", None, " \n", "two words", "two words", "x" * 3000, " ".join(words(99, 9000))]
    made = [(i, text, "en", None, len(text or ""), "extra") for i, text in enumerate(texts)]
    return [*made, made[3], (None, texts[4], None, "s", None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    found = exact_dedup.duplicate_classes(docs).collect()
    plain = Counter(re.sub(r"[\x20\x09-\x0D]", "", row[1] or "") for row in rows)
    assert len(found) == len(rows)
    assert sorted(row.group_size for row in found) == sorted(plain[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")] for row in rows)
    assert {row.keep_id for row in found if row.doc_id in (0, 8, 9)} == {9}
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(plain)
    assert exact_dedup.drop_duplicates(empty).count() == 0


def test_hash_collisions_are_told_apart(docs, rows, monkeypatch):
    """With one hash for all texts, comparing their content still separates them."""
    monkeypatch.setattr(exact_dedup.F, "md5", lambda _: exact_dedup.F.lit("00"))
    sizes = exact_dedup.duplicate_classes(docs).select("group_size").collect()
    assert sum(1 / row[0] for row in sizes) == pytest.approx(len({re.sub(r"\s", "", row[1] or "") for row in rows}))


def test_repeated_passages(docs, rows, empty):
    texts = [(row[1] or "").encode() for row in rows]
    seen = Counter(text[i:i + 200] for text in texts for i in range(len(text) - 199))
    want = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want.append((len(text), int(gone.sum()), int((np.diff(np.insert(gone, 0, False).astype(int)) == 1).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    for most in (repeats.MOST_SURROUNDINGS, 1):  # in one task each, and as single rows
        repeats.MOST_SURROUNDINGS, before = most, repeats.MOST_SURROUNDINGS
        got = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
        repeats.MOST_SURROUNDINGS = before
        assert sorted(got) == sorted(want)
    assert repeats.remove_repeats(empty).count() == 0


def test_copies_of_a_text_are_ordered_once(spark, monkeypatch):
    """However often a text is repeated, its passages meet those of an edited copy as single rows."""
    said, ordered, order = words(800, 150), [], repeats.order_windows
    edited = " ".join([*said[:75], "edited", *said[76:]])
    monkeypatch.setattr(repeats, "order_windows", lambda rows, length: ordered.extend(rows.collect()) or order(rows, length))
    docs = spark.createDataFrame([(i, " ".join(said)) for i in range(40)] + [(99, edited)], "doc_id long, text string").repartition(3)
    kept = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert kept.pop(99) == b"edited" and set(kept.values()) == {b""}
    assert 1 < len(ordered) == len({(r.text_key, r.first) for r in ordered})


def test_near_duplicates(spark, docs, rows, empty):
    # a family of edited copies, of which only some are linked directly
    draw, family, base = random.Random(5), [], words(500, 120)
    for i in range(60):
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(120)] = f"edit{i}"
        family.append((1000 + i, " ".join(copy), "en", "s", 1, ""))
    held = rows + family
    sets = []
    for row in held:
        said = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets.append({tuple(said[i:i + 5]) for i in range(len(said) - 4)} if len(said) > 4 else {tuple(said)} if said else set())
    part = list(range(len(held)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                part = [part[j] if p == part[i] else p for p in part]
    least = {p: min((held[i][0] for i, q in enumerate(part) if q == p and held[i][0] is not None), default=None) for p in part}
    want = Counter((row[0], len(s), least[p] if s else row[0]) for row, s, p in zip(held, sets, part, strict=True))
    got = near_duplicates.near_duplicate_groups(docs.union(spark.createDataFrame(family, SCHEMA)))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == want
    left = near_duplicates.keep_one_of_each(docs)
    assert left.columns == docs.columns and left.where("doc_id in (0, 8, 9, 10)").count() == 1
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_unrelated_texts_without_an_id_of_their_own_all_stay(spark):
    """Null and repeated ids do not make one group of texts that share nothing."""
    texts = [" ".join(words(700 + i, 60)) for i in range(8)]
    near = texts[0] + " more"
    rows = [(None, t) for t in [*texts[:5], near, texts[1]]] + [(7, t) for t in texts[5:]] + [(8, texts[5] + " more")]
    left = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.removesuffix(" more") for r in left) == sorted(texts)


def test_low_similarities_find_partners_of_other_sizes(spark):
    """Each text and one three times as long that holds it are linked at 30 %."""
    texts = [" ".join(words(900 + i, 400)) for i in range(12)]
    rows = list(enumerate(texts)) + [(100 + i, text + " " + " ".join(words(950 + i, 850))) for i, text in enumerate(texts)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=30)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 100 for i, _ in rows}


def test_quality_rules(docs, rows, empty):
    for row in compression.quality_rules(docs).where("doc_id is not null").collect():
        text = next(r[1] for r in rows if r[0] == row.doc_id) or ""
        said = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(said[i:i + 8]) for i in range(len(said) - 7))
        again = {j for i in range(len(said) - 7) if runs[tuple(said[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(said), sum(map(len, said)), len(again))
        assert row.kept == (20 <= len(said) and not again)
    assert compression.quality_rules(empty).count() == 0


def test_encoded_text_is_told_from_prose(spark):
    """Base64 and random characters, made up here, fail at every length; the same sentences in several scripts stay."""
    draw, made = random.Random(8), []
    for n in (100, 150, 300, 700, 1000, 3000, 5000, 20_000, 100_000):
        width = min(n // 21 - 1, 30)
        for text in (base64.b64encode(draw.randbytes(n)).decode(), "".join(chr(draw.randrange(33, 127)) for _ in range(n))):
            made.append(" ".join(text[i:i + width] for i in range(0, n, width))[:n])
    prose = [
        "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit of brotherhood.",
        "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt und sollen einander im Geiste der Brüderlichkeit begegnen.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
        "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء. لكل فرد الحق في الحياة والحرية وسلامة شخصه.",
        "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 서로 형제애의 정신으로 행동하여야 한다.",
        *(" ".join(words(n, n)) for n in (100, 400, 2000, 20_000))]
    judged = compression.quality_rules(spark.createDataFrame(list(enumerate(made + prose)), "doc_id long, text string")).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if r.kept} == set(range(len(made), len(made + prose)))
    assert all(r.bad_chunks == (r.doc_id < len(made)) for r in judged if r.word_chars > 4096)


def test_quality_votes(spark, empty):
    """Decorated text is told from plain text on rows that were not learned from."""
    texts = [(i, " ".join(w + "###" * (i % 2) for w in words(i, 60)), None, None, None, None) for i in range(120)]
    docs = spark.createDataFrame([*texts, (200, None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(None, 1), (5, None)], "doc_id long, quality int")
    space = quality.learn(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, space).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(80, 120)) and 0 <= scores[200] <= 1
    assert quality.keep_good(docs, space).columns == docs.columns
    assert {r.score for r in quality.score_quality(docs, quality.learn(empty, labels)).collect()} == {0.5}


def test_quality_can_show_in_the_wording(spark):
    """Texts of the same form, of which the bad ones use other words."""
    kinds = [["stone", "river", "cloud", "field", "grass"], ["prize", "bonus", "money", "click", "offer"]]
    texts = [(i, " ".join(random.Random(i).choice(kinds[i % 2]) for _ in range(40))) for i in range(160)] + [(3, "stone " * 40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    space = quality.learn(docs, spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int"))
    again = quality.learn(docs.repartition(5), spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, quality int"))
    assert np.array_equal(space.vectors, again.vectors)  # also where an id has several texts
    scores = {r.doc_id: r.score for r in quality.score_quality(docs.where("doc_id >= 80"), space).collect()}
    assert all((score >= 0.5) == (i % 2 == 0) for i, score in scores.items())


def test_byte_bpe_round_trip(docs, rows, empty):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert Counter(bytes(r.bytes) for r in decoded) == Counter((row[1] or "").encode() for row in rows)
    assert byte_bpe.encode_documents(empty, ranks).count() == byte_bpe.token_digests(empty, ranks).count() == 0


def test_long_texts_are_encoded_as_a_whole(spark, monkeypatch):
    """Parts of texts give the ids of the whole text, also where white space goes on for millions of characters."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(ranks, "rb") as file:
        codec = byte_bpe.TextCodec(file.read())
    draw, space = random.Random(1), "\t\n\v\f\r \x85\xa0\u2002\u2028\u3000\x1c\x1f"
    texts = ["".join(draw.choice([draw.choice(space) * draw.choice([1, 1, 2, 9, 40]), "ab", "Été's", "12", "漢字", "!?'s", " a"]) for _ in range(draw.randint(0, 30))) for _ in range(1000)]
    with monkeypatch.context() as patch:
        patch.setattr(byte_bpe, "PART_CHARS", 5)
        patch.setattr(byte_bpe, "LONG_SPACE", re.compile(byte_bpe.LONG_SPACE.pattern.replace("65536", "5")))
        assert all(np.concatenate(list(codec.encode(text))).tolist() == codec.split.encode_ordinary(text) for text in texts)
    texts = [*texts[:50], None, " \n" * 2_000_000 + "end", "x" + " " * 3_000_000]
    for row in byte_bpe.token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        if len(text) < 1_000_000:
            ids = np.array(codec.split.encode_ordinary(text), "<u4")
            assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())


def test_packing(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    placed = packing.pack_pieces(packing.token_pieces(docs, path, keep_ids=True)).collect()
    want = [np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for row in rows]
    assert Counter(zlib.crc32(ids[i:i + 8192]) for ids in want for i in range(0, len(ids), 8192)) == Counter(r.ids_crc32 for r in placed)
    by_sequence: dict = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert len(by_sequence) <= 1 + -(-sum(r.length for r in placed) // 2048)
    assert packing.pack_pieces(packing.token_pieces(empty, path)).count() == 0


def test_plan_places_every_length():
    counts = np.bincount(np.random.default_rng(3).integers(1, 65, 20_000), minlength=65)
    plan, placed = packing.plan_sequences(counts.copy(), 40), np.zeros(65, int)
    for repeat, pattern in plan:
        assert sum(pattern) <= 64
        np.add.at(placed, pattern, repeat)
    assert (placed == counts).all()
    assert sum(r for r, _ in plan) <= 1.02 * (counts * np.arange(65)).sum() / 64


def test_shards(docs, rows, empty):
    placed = sharding.shard_documents(docs, 4).collect()
    assert len(placed) == len(rows)
    by_text: dict = {}
    for r in placed:
        by_text.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(len(shards) == 1 for shards in by_text.values())
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, 4).count() == 0
    sizes = np.random.default_rng(2).lognormal(7, 1, 5000)
    loads = np.bincount(sharding.difference(sizes, np.full(40, sizes.sum() / 40)), sizes, 40)
    assert loads.max() - loads.min() < 0.001 * loads.mean()


def test_personal_data(spark, empty):
    """Invented addresses and numbers; the second token follows words that do not call it a secret."""
    key = hashlib.sha1(b"made up").hexdigest()
    texts = ["é a@b.co_d@e.fg, 10.0.0.256 and 10.0.0.25.", f'x token = "{key}" y', f"we saw commit {key}", "+1 (555) 010-0000 or 4111 1111 1111 1111", "", None, "a" * 50_000 + ".1" * 5000]
    docs = spark.createDataFrame([(i, t, "base", "added", None, None) for i, t in enumerate(texts)], SCHEMA)
    model = pii.fit_span_model(spark)
    found = {r.doc_id: ([(s.kind, s.start, s.end) for s in r.base], [s.kind for s in r.added]) for r in pii.find_personal_data(docs, model).collect()}
    assert found[0][0] == [("email", 2, 8), ("email", 8, 15), ("ip", 32, 41)]
    assert found[1] == ([], ["secret"]) and found[2] == ([], []) and found[4] == found[5] == ([], [])
    assert [kind for kind, _, _ in found[3][0]] == ["card", "phone"]
    clean = {r.doc_id: r.text for r in pii.redact(docs, model).collect()}
    assert clean[1] == 'x token = "[secret]" y' and clean[5] is None and clean[2] == texts[2]
    assert pii.redact(empty, model).columns == empty.columns


def test_url_filters_follow_the_lists_in_time(spark):
    entries = spark.createDataFrame([("ads", "Bad.org", 10, True), ("ads", "bad.org", 20, False), ("ads", "bad.org", 20, False), ("spam", "ok.org/x", 5, True), (None, "ok.org", 1, True)],
                                    "list_name string, entry string, changed_at int, listed boolean")
    asked = [("http://a.bad.org/y", 9), ("http://a.bad.org/y", 10), ("http://a.bad.org/y", 10), ("http://a.bad.org/y", 20), ("https://u@OK.org:80/x/z?q", 6), ("http://ok.org/xx", 6), (None, 6), ("no url", None)]
    judged = url_filters.judge_captures(spark.createDataFrame([(*a, "clash") for a in asked], "url string, fetched_at int, host string"), entries)
    assert Counter((r.url, r.fetched_at, r.blocked_by) for r in judged.collect()) == Counter(
        (url, at, by) for (url, at), by in zip(asked, [None, "ads", "ads", None, "spam", None, None, None], strict=True))


def test_url_filters_know_deep_paths_and_their_case(spark):
    entries = spark.createDataFrame([("l", entry, 1, True) for entry in ("A.org/x/y/z/deep", "B.org/Warez", "c.org/dir/")], "list_name string, entry string, changed_at int, listed boolean")
    urls = {"http://a.org/x/y/z/deep/er?q": True, "http://a.org/x/y/z": False, "http://b.ORG/Warez/x": True, "http://b.org/warez/x": False, "http://c.org/dir/x": True}
    judged = url_filters.judge_captures(spark.createDataFrame([(url, 2) for url in urls], "url string, fetched_at int"), entries)
    assert {r.url: r.blocked for r in judged.collect()} == urls
