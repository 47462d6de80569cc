"""Session helpers: building a session for command-line use and finding shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: The most tasks in which Spark looks up the files of a read. By default each file of a micro-batch gets a task of its own,
#: which takes longer than reading it does.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Settings for streams of many small files, one document in each. Opening such a file takes as long as reading 16 KB; by
#: default Spark puts only some thirty into a task, and each task writes files of its own to the tables. Tasks of 32 MB keep the
#: large documents from ending up together in one. Several threads archive what is read, and Python gets a few hundred documents at a
#: time. Each file is read once, so its listing isn't kept, and on a local disk nobody looks for a checksum file beside it.
SMALL_FILES = {
    LISTING_TASKS: "64",
    "spark.sql.files.openCostInBytes": "16384",
    "spark.sql.files.maxPartitionBytes": "33554432",
    "spark.sql.streaming.fileSource.cleaner.numThreads": "8",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    LISTING_TASKS: "64",
}


def build_session(master: str | None = None, app_name: str = "threadlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must land files or cut lineage write below this folder, which on a cluster is a
    shared file system every executor can reach. It is read from the session. Only a local
    session (``local[...]`` master, one machine) without the setting gets a fresh private folder;
    on a cluster a missing setting is a configuration error.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
                "before running jobs that write intermediate or output files")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="threadlens-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root; nothing is ever reused."""
    return f"{checkpoint_root(spark)}/threadlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
