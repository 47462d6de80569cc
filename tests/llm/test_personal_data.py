"""Personal data: strict spans against plain patterns, credentials in unseen sentences, and very many spans. All data here is made up."""

import hashlib
import random
import re
import time

import pytest

from threadlens.llm import pii


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(spark)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    for kind, pattern in patterns:
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or (kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")))
                    or (kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)) or (kind == "phone" and 9 <= len(digits) <= 15)):
                yield kind, match.start(), match.end(), match[0]


def test_strict_spans_equal_the_plain_patterns(spark, model):
    draw = random.Random(2)
    bits = ["a@b.co", "x@y", ".", "@", "-", " ", "é", "\n", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-0000", "+49", "0", "7", "12", "a.b", "(", "ünï", "token=" + "ab12" * 9]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randint(0, 60))) for _ in range(1500)]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), model).collect()
    assert all([tuple(span) for span in row.base] == list(plain_spans(row.text)) for row in found)
    for row in found:  # further spans lie apart from these and from each other
        added = [(span.start, span.end) for span in row.added]
        assert all(row.text[span.start:span.end] == span.found for span in row.added)
        assert all(a[1] <= b[0] for a, b in zip(added, added[1:], strict=False))
        assert not any(start < span.end and span.start < end for start, end in added for span in row.base)
    assert sum(len(row.added) for row in found) > 100


def test_credentials_are_found_in_other_sentences(spark, model):
    forms = ["token={}", "API_KEY={}", "api_key: {}", 'password = "{}"', "https://h.example/v1?token={}"]
    other = ["see commit {}", "sha1 {} of the file", "https://h.example/blob/{}"]
    around = ["Please rotate {} before Monday.", "{}", "Il faut {} pour la suite", "the log ends with {} and stops", "env {}\nrun"]
    rows = [(form, around[i % 5].format(form.format(hashlib.sha1(f"{form}{i}".encode()).hexdigest()))) for form in forms + other for i in range(100)]
    clean = pii.redact(spark.createDataFrame(rows, "form string, text string"), model).collect()
    for form in forms:
        assert sum("[secret]" in row.text for row in clean if row.form == form) >= 90, form
    for form in other:
        assert sum("[" not in row.text for row in clean if row.form == form) >= 90, form


def test_a_text_with_very_many_spans(spark, model):
    many = 50_000
    text = " ".join(f"é{i}@host.example token={hashlib.md5(str(i).encode()).hexdigest()[:12]}{'Xyz' * 5}" for i in range(many))
    begun = time.monotonic()
    clean = pii.redact(spark.createDataFrame([(text,)], "text string"), model).first().text
    assert clean == " ".join(["é[email] token=[secret]"] * many)
    assert time.monotonic() - begun < 60


def test_columns_of_any_name_pass_through(spark, model):
    row = ("a@b.co", "b", 1, None, "r", "s")
    docs = spark.createDataFrame([row], "text string, base string, added int, _cuts string, `_row` string, `a.b` string")
    assert tuple(pii.redact(docs, model).first()) == ("[email]", *row[1:]) and pii.redact(docs, model).columns == docs.columns
    found = pii.find_personal_data(docs, model)
    assert found.columns == ["text", "_cuts", "_row", "a.b", "base", "added"] and found.first()["base"][0].end == 6
