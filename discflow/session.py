"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings a job on this data wants from its session; a cluster's own
# session builder may set more.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OPEN_FILES = 16  # partition folders, such as seasons, that one task writes to at a time


def build_session(master: str | None = None, app_name: str = "discflow",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write their tables and state to.

    This is ``spark.checkpoint.dir`` (or the folder given to
    ``SparkContext.setCheckpointDir``) when set, else the session's
    warehouse folder, which a cluster points at shared storage. No
    machine-local temporary folder is used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def write_partitions_unsorted(spark: SparkSession) -> None:
    """Let the session's tasks keep a file open for each partition folder they write to.

    Otherwise each task first sorts all its rows by folder, which holds them in
    memory or spills them. Rows of more than ``OPEN_FILES`` folders in one task
    are still sorted. A session that names its own number keeps it.
    """
    if spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))


def job_dir(spark: SparkSession, name: str) -> str:
    """Folder for the output table or state of the job ``name``."""
    return f"{shared_dir(spark)}/discflow/{name}"
