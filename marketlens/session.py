"""Session settings and shared storage locations.

Every job runs on a plain ``SparkSession``. ``build_session`` applies the settings the library relies on; an existing
cluster session only needs the same SQL settings, which ``apply_settings`` sets.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# SQL settings the reports depend on: exact ANSI arithmetic, zone-less month boundaries, and adaptive execution so
# that join strategy, skewed partitions and partition counts are decided from measured sizes at run time.
SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def apply_settings(spark: SparkSession) -> SparkSession:
    """Set the SQL settings the library needs on an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings; the web UI stays off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if master:
        builder = builder.master(master)
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return apply_settings(builder.getOrCreate())


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the whole cluster")
    return f"{root.rstrip('/')}/marketlens"


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir``, which on a cluster names storage that every executor and the
    driver can reach. Jobs write checkpoints, streaming progress and intermediate tables there, never to a
    machine-local folder.
    """
    return f"{_shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the shared checkpoint location for results made from ``source``; the same on every call."""
    return f"{_shared_root(spark)}/{purpose}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder in shared storage for tables that only the steps inside read; it is removed after them."""
    path = shared_folder(spark, purpose)
    try:
        yield path
    finally:
        remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


ROWS_PER_PARTITION = 500_000
PARTITION_BYTES = str(16 * 2 ** 20)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Settings for steps over ``rows`` input rows, under which more rows make more tasks instead of larger ones.

    A fixed number of shuffle partitions gives each task more keys to hold as tables grow. Here it follows the rows, and
    adaptive execution merges what turns out small. Files are read in pieces of a bounded size, too. The session's own
    settings come back afterwards, so the steps must run inside and not just be planned there.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_PARTITION))
    settings = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": PARTITION_BYTES,
                "spark.sql.files.maxPartitionBytes": PARTITION_BYTES}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's ``spark.checkpoint.dir``; only where it is unset, set ``fallback`` (for local runs)."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
