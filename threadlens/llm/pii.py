"""Personal data: strict patterns, and boosted trees that judge further candidate spans.

Everything runs as DataFrame expressions; a document never leaves its row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,found:string>>"
SEEN = "array<struct<kind:string,start:int,end:int,found:string,before:string>>"
_LOCAL = "A-Za-z0-9._%+-"
#: Kind, text that must occur at all, and pattern. They match what the plain patterns in the comments match, but
#: never try a run of characters from its middle, so their time stays linear in the text.
STRICT = [
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    ("email", "@", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    ("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    # [0-9]([ -]?[0-9])+ with 13 digits or more
    ("card", r"[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", r"(?<![0-9])[0-9](?:[ -]?+[0-9]){12,}+"),
    ("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Generous patterns for what the strict ones miss: credentials, numbers in groups, spelled-out addresses.
CANDIDATES = [
    ("secret", r"[A-Za-z0-9_+/-]{16}", r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+={0,2}+"),
    ("number", r"[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9]", r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+"),
    ("address", r"(?i)[(\[]at[)\]]", r"(?i)[\w.-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,64}){1,4}"),
]
BEFORE = 32
_CUES = {
    "says_secret": r"(?i)(?:token|secret|key|passw|pwd|auth|bearer|credential)\w*\W{0,6}$",
    "says_person": r"(?i)(?:phone|tel|call|mobile|fax|ssn|social|passport|iban|account|card|born)\b.{0,16}$",
    "says_contact": r"(?i)(?:mail|write|contact|reach)\b.{0,16}$",
    "says_other": r"(?i)(?:commit|sha|md5|checksum|hash|isbn|version|http|order|page|total|build|issue|base64)\b.{0,24}$",
    "assigned": r"[=:]\s?[\"']?$",
    "in_path": r"[/#&?.]$",
}
FEATURES = ["secret", "number", "address", "length", "digits", "capitals", "letters", "groups", "hex", *_CUES]


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column, power: float = 0.5) -> Column:
    """``items`` as an array of arrays with n ** power of them each."""
    size = F.greatest(F.lit(16), F.ceil(F.pow(F.size(items), F.lit(power)))).cast("int")
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), size), lambda at: F.slice(items, at + 1, size))


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item, by ``step`` from the state before it and the item.

    Appending to an array copies it. Blocks of blocks keep the copies short, so long arrays take little more than
    linear time.
    """
    def after_first(states: Column) -> Column:
        return F.slice(states, F.lit(2), F.size(states))

    def through(held: Column, state: Column, depth: int) -> Column:
        """``state``, then the state after each item held."""
        if not depth:
            return F.aggregate(held, F.array(state), lambda states, item: F.concat(states, F.array(step(F.element_at(states, -1), item))))
        done = F.aggregate(blocks(held, depth / (depth + 1)), F.array(F.array(state)),
                           lambda states, block: F.concat(states, F.array(through(block, F.element_at(F.element_at(states, -1), -1), depth - 1))))
        return F.concat(F.array(state), F.flatten(F.transform(done, after_first)))

    return with_value(items, lambda held: after_first(through(held, first, 2)))


def find_spans(text: Column, kind: str, needs: str, pattern: str) -> Column:
    """All matches of ``pattern`` with their code point offsets, end exclusive, and the text in front of them.

    The text between matches (``split``) and the matches (``regexp_extract_all``) add up to the offsets.
    """
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")),
                     lambda pair: pair["found"].isNotNull())

    def step(last: Column, pair: Column) -> Column:
        start = last["end"] + F.length(pair["gap"])
        before = F.right(F.concat(last["before"], last["found"], F.right(pair["gap"], F.lit(BEFORE))), F.lit(BEFORE))
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"), before.alias("before"))

    nothing = F.struct(F.lit(kind).alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("found"), F.lit("").alias("before"))
    possible = F.contains(text, F.lit(needs)) if needs == "@" else text.rlike(needs)
    return F.when(possible, running(pairs, nothing, step)).otherwise(F.array()).cast(SEEN)


def is_strict(span: Column) -> Column:
    """Whether a match of a strict pattern is what its kind asks for."""
    digits = F.regexp_replace(span["found"], "[^0-9]", "")
    size = F.length(digits)
    return (F.when(span["kind"] == "ip", span["found"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(span["kind"] == "card", size.between(13, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", size.between(9, 15)).otherwise(True))


def features(span: Column) -> list[Column]:
    """Format of the span and words in front of it, in the order of ``FEATURES``."""
    found, before = span["found"], span["before"]

    def count(kind: str) -> Column:
        return F.length(F.regexp_replace(found, f"[^{kind}]", ""))

    plain = [*(span["kind"] == kind for kind, _, _ in CANDIDATES), F.length(found), count("0-9"), count("A-Z"), count("a-z"),
             F.size(F.split(found, r"[ ().-]+")), found.rlike("^[0-9a-fA-F]+$")]
    return [value.cast("double").alias(name) for name, value in zip(FEATURES, [*plain, *(before.rlike(p) for p in _CUES.values())], strict=True)]


def examples(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Labelled candidates: what the generators find in short invented phrases with (1) or without (0) personal data.

    ``label`` and the span's ``features``. Each phrase is a template filled from a hash of its number, so every
    run learns from the same rows. Of a phrase with personal data, only candidates that touch it count.
    """

    def draw(salt: str, n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def pick(salt: str, *values: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), draw(salt, len(values)) + 1)

    def digits(salt: str, n: int) -> Column:
        return F.lpad(draw(salt, 10 ** n).cast("string"), n, "0")

    key = F.sha1(F.col("id").cast("string").cast("binary"))
    code = F.element_at(F.array(key, F.md5(key), F.regexp_replace(F.base64(F.unhex(key)), "=", ""), F.upper(key)), draw("code", 4) + 1)
    line = F.concat_ws("pick", digits("a", 3), digits("b", 3), digits("c", 4))
    phone = F.replace(line, F.lit("pick"), pick("sep", "-", ".", " "))
    words = pick("word", "the river was", "as shown in", "we found that", "und dann", "les autres")
    templates = [
        (1, F.concat(pick("cue", "token", "api_key", "API_KEY", "secret", "password", "access key", "auth", "SECRET_KEY", "the token", "?access_token", "export AUTH_TOKEN"),
                     pick("eq", ' = "', ": ", "=", "='", "=", '": "')), code),
        (1, F.concat(pick("cue", "call ", "phone: ", "tel. ", "mobile ", "fax "), F.lit("")), phone),
        (1, F.concat(pick("cue", "ssn ", "social security ", "SSN: "), F.lit("")), F.concat_ws("-", digits("a", 3), digits("b", 2), digits("c", 4))),
        (1, pick("cue", "write to ", "mail ", "contact ", "reach me: "), F.concat(pick("who", "ann.lee", "omar", "j-smith"), F.lit(" (at) host"), digits("a", 1), F.lit(" (dot) com"))),
        (0, F.concat(words, pick("cue", " commit ", " sha1 ", " checksum: ", " https://host.example/a/", " md5=", " checksum=", " ?page=", " "), F.lit("")), code),
        (0, F.concat(words, F.lit(" ")), pick("long", "internationalisation", "self-contained-and-then-some", "either/or/and/neither/nor", "snake_case_name_for_all", "--------------------")),
        (0, F.concat(words, pick("cue", " ", " ISBN ", " version ", " order ", " page ", " total ", " on "), F.lit("")),
         F.element_at(F.array(F.concat(digits("a", 8), digits("b", 8)), phone, F.concat(F.lit("2024-0"), digits("a", 1), F.lit("-1"), digits("b", 1), F.lit(" 12")),
                              F.concat_ws(" ", digits("a", 2), digits("b", 3), digits("c", 3)), F.concat(F.lit("978-3-16-"), digits("a", 6), F.lit("-0"))), draw("form", 5) + 1)),
        (0, F.concat(words, F.lit(" ")), F.concat(pick("who", "look", "held", "price"), F.lit(" (at) noon.then"))),
    ]
    options = F.array(*(F.struct(F.lit(float(label)).alias("label"), before.alias("before"), found.alias("found")) for label, before, found in templates))
    drawn = spark.range(0, rows, 1, 2).withColumn("example", F.element_at(options, draw("template", len(templates)) + 1))
    start, text = F.length("example.before"), F.concat("example.before", "example.found", pick("after", "", ".", '"', " and more"))
    found = drawn.select("id", "example.label", start.alias("start"), (start + F.length("example.found")).alias("end"),
                         F.explode(F.concat(*(find_spans(text, *pattern) for pattern in CANDIDATES))).alias("span"))
    touches = (F.col("span.start") < F.col("end")) & (F.col("span.end") > F.col("start"))
    return found.where((F.col("label") == 0) | touches).select("id", "label", F.col("span.kind").alias("kind"), *features(F.col("span")))


@dataclass
class SpanModel:
    """Boosted trees as nested conditions, and the least margin that redacts, by kind of candidate."""

    trees: list[tuple[float, object]]
    thresholds: dict[str, float]

    def margin(self, span: Column) -> Column:
        def value(node: object) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, limit, low, high = node
            return F.when(span[name] <= limit, value(low)).otherwise(value(high))

        return reduce(lambda a, b: a + b, (value(tree) * weight for weight, tree in self.trees))


def read_tree(lines: list[str]) -> object:
    """A tree from its printed form: a prediction, or (feature, limit, if at most, if above)."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = read_tree(lines)
    lines.pop(0)  # the matching Else
    return FEATURES[int(feature)], float(limit), low, read_tree(lines)


def fit_span_model(spark: SparkSession, precision: float = 0.99, rows: int = 4000) -> SpanModel:
    """Boost trees on three quarters of the examples and calibrate thresholds on the rest.

    A kind's threshold is the lowest margin above which at least ``precision`` of its examples are
    personal data.
    """
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples(spark, rows)).persist()
    fitted = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(data.where("id % 4 > 0"))
    trees = [(weight, read_tree([x for x in tree.toDebugString.split("\n")[1:] if x.strip()]))
             for weight, tree in zip(fitted.treeWeights, fitted.trees, strict=True)]
    judged = (fitted.transform(data.where("id % 4 = 0"))
              .select("kind", "label", F.round(vector_to_array("rawPrediction")[1], 6).alias("margin"))
              .orderBy("kind", F.desc("margin"), "label").collect())
    data.unpersist()
    thresholds: dict[str, float] = {}
    for kind, _, _ in CANDIDATES:
        right = seen = 0
        for row in (row for row in judged if row["kind"] == kind):
            right, seen = right + row["label"], seen + 1
            if right >= precision * seen and row["label"]:
                thresholds[kind] = row["margin"] / 2 - 1e-5  # Spark reports twice the trees' sum
    return SpanModel(trees, thresholds)


def apart_from(spans: Column, base: Column) -> Column:
    """The ``spans`` that overlap none of ``base``.

    Both are sorted by start, base spans first. One pass carries how far the base spans so far reach, one pass
    from the end carries where the next one starts.
    """
    def marked(held: Column, loose: bool) -> Column:
        return F.transform(held, lambda s: F.struct(s["start"].alias("start"), F.lit(loose).alias("loose"), s["end"].alias("end"), s.alias("span")))

    def reach(last: Column, item: Column) -> Column:
        until = F.when(item["loose"], last["until"]).otherwise(F.greatest(last["until"], item["end"]))
        return F.struct(item.alias("item"), until.alias("until"))

    def meet(last: Column, ahead: Column) -> Column:
        item = ahead["item"]
        free = item["loose"] & (ahead["until"] <= item["start"]) & (last["next"] >= item["end"])
        return F.struct(F.when(free, item["span"]).alias("span"), F.when(item["loose"], last["next"]).otherwise(item["start"]).alias("next"))

    def free(items: Column) -> Column:
        ahead = running(items, F.struct(items[0].alias("item"), F.lit(0).alias("until")), reach)
        back = running(F.reverse(ahead), F.struct(F.lit(None).cast(SEEN[6:-1]).alias("span"), F.lit(2**31 - 1).alias("next")), meet)
        return F.filter(F.transform(back, lambda b: b["span"]), lambda s: s.isNotNull())

    both = F.array_sort(F.concat(marked(base, False), marked(spans, True)))
    return F.when((F.size(base) == 0) | (F.size(spans) == 0), spans).otherwise(with_value(both, free)).cast(SEEN)


def best_apart(judged: Column) -> Column:
    """Of spans that overlap, the longer one, then that with the larger ``margin``; ``judged`` is sorted by start."""
    def rank(span: Column) -> Column:
        return F.struct(span["end"] - span["start"], span["margin"])

    def step(last: Column, span: Column) -> Column:
        apart = span["start"] >= last["best"]["end"]
        return F.struct(F.when(apart | (rank(span) > rank(last["best"])), span).otherwise(last["best"]).alias("best"), F.when(apart, last["best"]).alias("done"))

    def kept(spans: Column) -> Column:
        states = running(F.slice(spans, F.lit(2), F.size(spans)), F.struct(spans[0].alias("best"), F.when(F.lit(False), spans[0]).alias("done")), step)
        return with_value(states, lambda held: F.concat(F.filter(F.transform(held, lambda s: s["done"]), lambda s: s.isNotNull()),
                                                        F.array(F.when(F.size(held) > 0, F.get(held, F.size(held) - 1)["best"]).otherwise(spans[0]))))

    return F.when(F.size(judged) > 1, kept(judged)).otherwise(judged)


def find_spans_in_text(rows: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base`` and ``added`` to ``rows``, which has ``text`` and no column that begins with an underscore but ``_row``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    strict = F.filter(F.concat(*(find_spans(text, *pattern) for pattern in STRICT)), is_strict)
    found = rows.withColumns({"base": strict, "_loose": F.concat(*(find_spans(text, *pattern) for pattern in CANDIDATES))})
    seen = found.withColumn("_seen", F.transform(apart_from(F.col("_loose"), F.col("base")), lambda c: F.struct(
        *(c[name].alias("of" if name == "kind" else name) for name in ("kind", "start", "end", "found")), *features(c))))

    def limit(span: Column) -> Column:
        return reduce(lambda rest, kind: F.when(span["of"] == kind, model.thresholds[kind]).otherwise(rest),
                      model.thresholds, F.lit(float("inf")))

    judged = seen.withColumn("_judged", F.array_sort(F.filter(F.transform("_seen", lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), c["of"].alias("kind"), c["found"].alias("found"),
        (model.margin(c) - limit(c)).alias("margin"))), lambda c: c["margin"] >= 0)))

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda c: F.struct(c["kind"], c["start"], c["end"], c["found"])).cast(SPANS)

    return judged.withColumns({"base": plain(F.col("base")), "added": plain(best_apart(F.col("_judged")))}).drop("_loose", "_seen", "_judged")


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``base`` and ``added``: arrays of kind, start, end and found text.

    ``base`` holds the strict matches by kind (email, ip, card, phone) and start. ``added`` holds the candidates the
    trees accept that touch no base span, by start; of candidates that overlap, the longer one stays. A
    null text has no spans. Both columns are added in one pass over the rows, without a shuffle; columns of
    these names are replaced.
    """
    found = find_spans_in_text(docs.select(F.struct("*").alias("_row"), "text"), model)
    kept = [F.col("_row").getField(name).alias(name) for name in docs.columns if name not in ("base", "added")]
    return found.select(*kept, "base", "added")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, as in ``[email]``.

    Overlapping spans are replaced together, under the first one's kind. Null texts stay null. All other
    columns stay as they are, whatever their names.
    """
    spans = find_spans_in_text(docs.select(F.struct("*").alias("_row"), "text"), model).withColumn("_spans", F.array_sort(F.transform(
        F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))

    def cut(last: Column, span: Column) -> Column:
        """What to replace, after which place of the text, and how far spans reach so far."""
        return F.struct(last["until"].alias("after"), span["start"].alias("start"), span["kind"].alias("kind"), F.greatest(last["until"], span["end"]).alias("until"))

    nothing = F.struct(F.lit(0).alias("after"), F.lit(0).alias("start"), F.lit("").alias("kind"), F.lit(0).alias("until"))
    cuts = spans.withColumn("_cuts", running(F.col("_spans"), nothing, cut))

    def replaced(block: Column) -> Column:
        """The text up to the last span of a block; only the block's part of the text is searched for each span."""
        first, last = block[0], F.element_at(block, -1)
        part = F.substring("text", first["after"] + 1, F.greatest(last["start"] - first["after"], F.lit(0)))
        return with_value(part, lambda held: F.array_join(F.transform(F.filter(block, lambda c: c["start"] >= c["after"]), lambda c: F.concat(
            F.substring(held, c["after"] - first["after"] + 1, c["start"] - c["after"]), F.lit("["), c["kind"], F.lit("]"))), ""))

    rest = F.substring("text", F.element_at("_cuts", -1)["until"] + 1, F.length("text"))
    text = F.when(F.size("_cuts") > 0, F.concat(F.array_join(F.transform(blocks(F.col("_cuts")), replaced), ""), rest)).otherwise(F.col("text"))
    return cuts.select(*(text.alias("text") if name == "text" else F.col("_row").getField(name).alias(name) for name in docs.columns))
