"""Groups of near-duplicate documents: an exact Jaccard join on word shingles, by group.

Similar documents are first partitioned into groups whose members are linked for certain. Between groups a
link needs tokens that both hold, so a matrix of tokens by groups (the union of each group's tokens)
bounds how much a document can share with a group, and only groups that qualify are opened.
Members of one group are never compared with each other again: they are connected already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.exact_dedup import keep_listed
from threadlens.llm.tables import stored
from threadlens.llm.textbytes import mix, parts, text_bytes, window_hashes, word_hashes

#: Chance to lose a linked text in the first pass, which counts a sample of its shingles, at most.
LOSS = 5e-13
HUB_KEYS = 4
#: Bytes of sets that are compared with each other together.
BLOCK = 1 << 19
#: Document ids broadcast to pick texts, at most; beyond it the texts are shuffled.
MOST_BROADCAST = 2_000_000


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 63-bit hashes; fewer words make one shingle."""
    data, bounds = text_bytes(column)
    words, opens = word_hashes(data, bounds, fold_case=True)
    runs, sets = window_hashes(words, size) >> np.uint64(1), []
    for first, end in zip(opens[:-1], opens[1:], strict=True):
        if end - first >= size:
            found = np.sort(runs[first:end - size + 1])
            sets.append(found[np.insert(found[1:] != found[:-1], 0, True)])
        else:
            sets.append(mix(window_hashes(words[first:end], end - first) + np.uint64(end - first)) >> np.uint64(1) if end > first else runs[:0])
    return sets


def sampling(percent: int) -> tuple[int, float]:
    """How many shingles of a set the first pass counts on average, and the share of them that must occur elsewhere.

    A set shares at least ``percent`` / 100 of its shingles with a partner; two fifths of that must show. The lower
    the share, the larger the sample: 64 shingles from 75 % on, 310 at 30 %. Smaller sets are counted whole.
    """
    share, least = min(percent, 75) / 100, 2 * min(percent, 75) / 500
    apart = least * math.log(least / share) + (1 - least) * math.log((1 - least) / (1 - share))
    return math.ceil(-math.log(LOSS) / apart), least


def sketch_sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    sample, _ = sampling(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = 1 << 63
        for batch in batches:
            for part in parts(batch, size=1 << 20):
                rows = []
                for tokens in shingle_sets(part.column("text"), size):
                    n = len(tokens)
                    if not n:
                        rows.append((0, 0, 0, [], []))
                        continue
                    # a partner may be larger by 100 / percent and must find these shingles in its own sample
                    wide = np.searchsorted(tokens, np.uint64(min(span * sample * 100 // (percent * n), span - 1)), "right")
                    own = np.searchsorted(tokens, np.uint64(min(span * sample // n, span - 1)), "right")
                    keys = [int(mix(tokens + np.uint64(k * 0x9E3779B97F4A7C15 % span)).min() >> np.uint64(1)) for k in range(1, HUB_KEYS + 1)]
                    name = int(mix(mix(tokens).sum(keepdims=True) + np.uint64(n))[0] >> np.uint64(1))
                    rows.append((n, name, int(own), tokens[:wide].view(np.int64), keys))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["doc_id", "text_key", "n", "set_key", "own", "sample", "keys"])

    return texts.mapInArrow(run, "doc_id long, text_key long, n long, set_key long, own long, sample array<long>, keys array<long>")


def whole_sets(texts: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, size=1 << 20):
                sets = [tokens.tobytes() for tokens in shingle_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays([part.column("set_key"), pa.array(sets, pa.binary())], ["set_key", "tokens"])

    return texts.select("set_key", "text").mapInArrow(run, "set_key long, tokens binary")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets reach the similarity, by their whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("set_key").alias("a"), F.col("tokens").alias("one")), "a")
            .join(sets.select(F.col("set_key").alias("b"), F.col("tokens").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(run, "a long, b long"))


def in_blocks(rows: DataFrame) -> DataFrame:
    """Gather the sets of each ``other`` in blocks of about ``BLOCK`` bytes, however many there are."""
    blocks = rows.groupBy("other").agg(F.ceil(F.sum(F.octet_length("tokens")) / BLOCK).alias("blocks"))
    return (rows.join(blocks, "other").groupBy("other", F.pmod(F.xxhash64("set_key"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("set_key", "tokens")).alias("held"))
            .select("other", F.col("held.set_key").alias("names"), F.col("held.tokens").alias("sets")))


def linked_blocks(cells: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of two blocks: ``a, one`` (names and sets) against ``b, more``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list] = ([], [])
            for a, one, b, more in zip(*(batch.column(name) for name in ("a", "one", "b", "more")), strict=True):
                names, sizes = np.array(b.as_py()), np.array([len(x) // 8 for x in more.as_py()])
                tokens, starts = np.frombuffer(b"".join(more.as_py()), np.uint64), np.cumsum(sizes) - sizes
                for name, own in zip(a.as_py(), one.as_py(), strict=True):
                    own = np.frombuffer(own, np.uint64)
                    held = own[np.minimum(np.searchsorted(own, tokens), len(own) - 1)] == tokens
                    common = np.add.reduceat(held, starts, dtype=np.int64)
                    hits = names[100 * common >= percent * (len(own) + sizes - common)]
                    found[0].extend([name] * len(hits))
                    found[1].extend(hits.tolist())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    return cells.select("a", "one", "b", "more").mapInArrow(run, "a long, b long")


def token_rows(sets: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "tokens", 1 << 22):
                data, bounds = text_bytes(part.column("tokens"))
                sizes = np.diff(bounds) // 8
                columns = [np.frombuffer(data.tobytes(), np.int64), *(np.repeat(part.column(c).to_numpy(), sizes) for c in ("set_key", "group", "n"))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "set_key", "group", "n"])

    return sets.select("set_key", "group", "n", "tokens").mapInArrow(run, "token long, set_key long, group long, n long")


def links_between_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups. ``sets`` has ``set_key, group, n, tokens``.

    Tokens are ordered by how many sets hold them, those of a single group first. Two linked sets of n and m
    tokens have at least ``percent * (n + m) / (100 + percent)`` in common, so the first common token lies
    near the front of both. Only such places enter the matrix, one row per token and group.
    """
    rows = token_rows(sets)
    common = stored(rows.groupBy("token").agg(F.count("*").alias("held"), (F.min("group") != F.max("group")).alias("wide"))
                    .where("wide").drop("wide"), "near-duplicates")
    shared = rows.join(common, "token")
    sizes = sets.groupBy("group").agg(F.count("*").alias("size"))
    enough = stored(shared.groupBy("set_key").agg(F.count("*").alias("outside"), F.first("n").alias("n"), F.first("group").alias("group"))
                    .where(F.col("outside") * 100 >= F.col("n") * percent).join(sizes, "group"), "near-duplicates")
    front = stored(shared.select("token", "held", "set_key").join(enough, "set_key")
                   .withColumn("place", F.col("n") - F.col("outside") + F.row_number().over(Window.partitionBy("set_key").orderBy("held", "token")) - 1)
                   .where(F.col("place") * 100 <= F.col("n") * (100 - percent)).drop("held"), "near-duplicates")

    def reaches(common: Column, n: str, m: str) -> Column:
        """Whether sets of ``n`` and at least ``m`` tokens can be linked with so many in common."""
        partner = F.greatest(F.col(m), F.ceil(F.col(n) * percent / 100))
        return common * (100 + percent) >= percent * (F.col(n) + partner)

    # a link is looked for from the smaller group, so many members never ask for a few strays
    matrix = front.groupBy("token", F.col("group").alias("other"), F.col("size").alias("other_size")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("place")).alias("behind"))
    qualified = ((F.struct("size", "group") < F.struct("other_size", "other")) & (F.col("most") * 100 >= percent * F.col("n"))
                 & reaches(F.col("n") - F.col("place"), "n", "least") & reaches(F.col("behind"), "n", "least"))
    opened = stored(front.join(matrix, "token").where(qualified).select("set_key", "other").distinct(), "near-duplicates")
    tokens = sets.select("set_key", "tokens")
    members = enough.select("set_key", F.col("group").alias("other")).join(opened.select("other").distinct(), "other")
    asking, asked = (in_blocks(side.join(tokens, "set_key")) for side in (opened, members))
    return linked_blocks(asking.select("other", F.col("names").alias("a"), F.col("sets").alias("one"))
                         .join(asked.select("other", F.col("names").alias("b"), F.col("sets").alias("more")), "other").drop("other"), percent)


def near_duplicate_groups(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, component, text_key`` for every row of ``docs``.

    A text's set holds its distinct runs of ``size`` lower-case words (A-Z only), or its whole sequence of
    fewer words. Two texts are linked when their sets' Jaccard similarity is at least ``percent`` / 100;
    ``component_id`` is the least ``doc_id`` reachable over links. A text without words, or null, is linked with
    nothing. Repeated rows are linked with each other; a null id is named only when its whole component has
    none. As ids can be null or repeated, only ``component`` tells components apart; it is null for texts without
    words. Only ``doc_id`` and ``text`` are read.
    """
    filled = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(filled).alias("text_key"), filled.alias("text"))
    sketches = stored(sketch_sets(texts, size, percent), "near-duplicates")
    sets = stored(sketches.where("n > 0").dropDuplicates(["set_key"]), "near-duplicates")

    # sets of which too little occurs elsewhere have no partner
    sampled = sets.select("set_key", "own", F.posexplode("sample").alias("at", "token"))
    again = sampled.groupBy("token").agg(F.count("*").alias("held")).where("held > 1")
    likely = (sampled.where("at < own").join(again, "token").groupBy("set_key", "own")
              .agg(F.count("*").alias("found"), F.sum("held").alias("held")).where(F.col("found") >= sampling(percent)[1] * F.col("own"))
              .select("set_key", F.struct((F.col("found") / F.col("own")).alias("share"), "held").alias("central")))
    chosen = stored(sets.drop("sample", "own").join(likely, "set_key"), "near-duplicates")
    wanted = chosen.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), "set_key")
    if chosen.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    picked = texts.join(wanted, (F.col("text_key") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    whole = stored(whole_sets(picked, size).dropDuplicates(["set_key"]), "near-duplicates")

    # the set with the least text of its own is near the original of its copies, and linked with most of them
    keyed = chosen.select("set_key", "central", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.max(F.struct("central", "set_key")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    pairs = keyed.join(hubs.select("key", F.col("hub.set_key").alias("b")), "key").where("set_key <> b").select(F.col("set_key").alias("a"), "b").distinct()
    links = stored(linked(pairs, whole, percent), "near-duplicates")
    groups = connected_components(links)
    grouped = (whole.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
               .select("set_key", F.coalesce("component", "set_key").alias("group"), (F.octet_length("tokens") / 8).cast("long").alias("n"), "tokens"))
    more = stored(links_between_groups(stored(grouped, "near-duplicates"), percent), "near-duplicates")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    named = stored(sketches.select("doc_id", "text_key", "n", "set_key")
                   .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
                   .withColumn("component", F.coalesce("component", "set_key")), "near-duplicates")
    least = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.where("n > 0").join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id", "component", "text_key")
            .unionByName(named.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"),
                                                     F.lit(None).cast("long").alias("component"), "text_key")))


def keep_one_of_each(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the least ``doc_id`` stays.

    A row without an id stays only when its whole group has none.
    """
    groups = stored(near_duplicate_groups(docs, percent, size).groupBy("component", "doc_id", F.col("text_key").alias("content"))
                    .agg(F.count("*").alias("copies")), "near-duplicates")
    first = (groups.where("component is not null").groupBy("component")
             .agg(F.min_by(F.struct("doc_id", "content", "copies"), F.struct(F.isnull("doc_id"), "doc_id", "content")).alias("row")).select("row.*"))
    alone = groups.where("component is null").select("doc_id", "content", "copies")
    return keep_listed(docs, first.unionByName(alone), F.xxhash64(F.coalesce("text", F.lit(""))))
