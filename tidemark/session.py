"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tidemark", checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with adaptive execution and UTC timestamps.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset so the
    cluster's own settings apply; AQE coalesces and splits partitions at run
    time, and skew-join splitting guards against hot keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Results that a job keeps go once nothing refers to them any more.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               # Streams keep one state row per key ever seen; RocksDB keeps it off the JVM heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        # Only for sessions whose cluster names no shared folder, such as local runs.
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Streaming checkpoints, keyed tables and lineage cuts go here, because
    executors can be lost and only a shared folder survives that. The setting
    is read from the session; a job fails rather than fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; tidemark needs a shared folder for its state")
    return "/".join([root.rstrip("/"), "tidemark", *parts])


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Path of a new folder in the shared work folder; what is written there goes when the block ends."""
    folder = work_dir(spark, name, uuid.uuid4().hex)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def path_tag(*values: str) -> str:
    """Short stable tag naming state that belongs to a given set of inputs."""
    return hashlib.sha1("\x00".join(values).encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at ``spark.checkpoint.dir`` if the context lacks one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark, "checkpoints"))
