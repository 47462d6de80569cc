"""URL filters that judge every capture by the list entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host without port, credentials or final dot; null where there is none."""
    host = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/:?#]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.+$", ""), F.lit(""))


def url_keys(url: Column) -> Column:
    """What an entry may name to cover ``url``: its host, each parent domain and all path beginnings.

    ``http://a.b.org/x/Y`` gives ``a.b.org``, ``b.org``, ``a.b.org/x`` and ``a.b.org/x/Y``.
    """
    host = url_host(url)
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^/]*//[^/?#]+/([^?#]*)", 1)
    segments = F.filter(F.split(path, "/"), lambda part: part != "")
    paths = F.transform(segments, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(segments, 1, i + 1), "/")))
    return F.array_distinct(F.concat(parents, paths))


def entry_key(entry: Column) -> Column:
    """``entry`` as ``url_keys`` writes it: the host in lower case, the path as it is, without empty segments."""
    segments = F.filter(F.split(entry, "/"), lambda part: part != "")
    return F.array_join(F.transform(segments, lambda part, i: F.when(i == 0, F.lower(part)).otherwise(part)), "/")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes into the intervals in which an entry is in force.

    ``entries`` has ``list_name, entry, changed_at, listed`` (true: added, false: removed). Returns
    ``list_name, entry, valid_from, valid_to``, from inclusive, to exclusive and null while still in
    force. Of changes at the same moment an addition wins; changes that alter nothing are dropped, so
    intervals of one entry never touch. Rows with a null in any of the columns are left out.
    """
    known = entries.select("list_name", entry_key(F.col("entry")).alias("entry"), "changed_at", "listed").na.drop()
    moments = known.groupBy("list_name", "entry", "changed_at").agg(F.max("listed").alias("listed"))
    in_time = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    turns = (moments.withColumn("before", F.coalesce(F.lag("listed").over(in_time), F.lit(False)))
             .where(F.col("listed") != F.col("before")))
    return (turns.withColumn("valid_to", F.lead("changed_at").over(in_time)).where("listed")
            .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``host, blocked, blocked_by, blocking_entry, n_lists``.

    A capture (``url``, ``fetched_at``) is blocked when an entry that covers its URL was in force at
    that moment. The longest such entry is named, then the first list by name; ``n_lists`` counts the
    lists that block it. Captures without a URL, host or time are not blocked. Columns of these
    names are replaced. Each (url, fetched_at) is judged once, however many rows repeat it.
    """
    added = ["host", "blocked", "blocked_by", "blocking_entry", "n_lists"]
    pages = captures.drop(*added)
    asked = (pages.select("url", "fetched_at").na.drop().distinct()
             .withColumn("entry", F.explode(url_keys(F.col("url")))))
    in_force = ((F.col("fetched_at") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    hits = asked.join(validity_intervals(entries), "entry").where(in_force)
    first = F.min(F.struct((-F.length("entry")).alias("size"), "list_name", "entry")).alias("first")
    verdicts = (hits.groupBy("url", "fetched_at").agg(first, F.count_distinct("list_name").alias("n_lists"))
                .select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"),
                        F.col("first.list_name").alias("blocked_by"), F.col("first.entry").alias("blocking_entry"), "n_lists"))
    return (pages.join(verdicts, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
            .drop("_url", "_at")
            .withColumns({"host": url_host(F.col("url")), "blocked": F.col("blocked_by").isNotNull(),
                          "n_lists": F.coalesce("n_lists", F.lit(0))})
            .select(*pages.columns, *added))
