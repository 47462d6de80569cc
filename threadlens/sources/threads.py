"""Thread documents as JSON: readers (batch and stream) and writers (JSON Lines or one object
file per post).

The layout must be declared: JSON Lines are read with ``multiLine`` off, one-object files with
it on. Reading JSON Lines with ``multiLine`` on silently keeps only the first record of each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.schemas import THREAD

THREAD_COLUMNS = [f.name for f in THREAD.fields]


def thread_json(thread: Column, pretty: bool = False) -> Column:
    """Serialise a thread struct to JSON text, writing nulls explicitly and keeping non-ASCII
    text as is."""
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(thread, options)


def read_threads(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read thread documents against the fixed nested schema (never inferred)."""
    return spark.read.schema(THREAD).option("multiLine", multiline).option("mode", "PERMISSIVE").json(path)


def write_thread_lines(threads: DataFrame, path: str, mode: str = "append") -> None:
    """Land threads as JSON Lines files, nulls written explicitly."""
    threads.select(*THREAD_COLUMNS).write.mode(mode).option("ignoreNullFields", "false").json(path)


def bad_id_reason(id_col: Column) -> Column:
    """Why a document cannot be stored under its id: ``null_id``, ``empty_id`` or
    ``bad_id_chars`` (a '/' or a backslash); null when the id is fine."""
    return (F.when(id_col.isNull(), F.lit("null_id"))
            .when(id_col == "", F.lit("empty_id"))
            .when(id_col.contains("/") | id_col.contains("\\"), F.lit("bad_id_chars")))


def file_name(post_id: str) -> str:
    """The name of a thread's file. Readers skip names that begin with ``_`` or ``.``, so such a character is
    written as its number, as is ``%`` in that place."""
    return (f"%{ord(post_id[0]):02X}{post_id[1:]}" if post_id[0] in "_.%" else post_id) + ".json"


def _write_object_files(folder: str):
    def write_partition(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            for post_id, text in zip(batch["id"], batch["json"]):
                if not post_id or "/" in post_id or "\\" in post_id:
                    raise ValueError(f"thread id cannot name a file: {post_id!r}")
                hidden = f"{root}/.{file_name(post_id)}.tmp"
                with filesystem.open_output_stream(hidden) as out:
                    out.write(text.encode("utf-8"))
                filesystem.move(hidden, f"{root}/{file_name(post_id)}")
            yield pd.DataFrame({"id": batch["id"].astype(object), "written": pd.Series(True, index=batch.index, dtype=bool)})
    return write_partition


def write_thread_files(threads: DataFrame, folder: str, pretty: bool = True, parallelism: int | None = None) -> DataFrame:
    """Write each thread as one JSON object file ``<folder>/<id>.json`` (see ``file_name``) from the executors.

    Each file is written under a hidden name and then renamed, so a reader never sees a half
    file and a later landing of the same id replaces the earlier one. Ids that cannot name a
    file are refused: filter them with ``bad_id_reason`` first. Returns one row per file written
    (lazily; the write happens when the result is evaluated). Writing many small files is bound
    by per-file latency, so ``parallelism`` spreads the documents over that many tasks first.
    """
    docs = threads.select("id", thread_json(F.struct(*THREAD_COLUMNS), pretty=pretty).alias("json"))
    if parallelism:
        docs = docs.repartition(parallelism)
    return docs.mapInPandas(_write_object_files(folder), "id string, written boolean")


def read_thread_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one-object-per-file thread documents back."""
    return read_threads(spark, folder, multiline=True)
