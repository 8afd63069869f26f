"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOT: str | None = None


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rollcall") -> SparkSession:
    """A local session with AQE on and the web UI off, for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder shared by all executors where jobs keep durable intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only when the
    session names none (a local run or a test) does this create a private folder and
    register it as the checkpoint folder.
    """
    global _LOCAL_WORK_ROOT
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if _LOCAL_WORK_ROOT is None:
        _LOCAL_WORK_ROOT = tempfile.mkdtemp(prefix="rollcall-work-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK_ROOT, "checkpoints"))
    return _LOCAL_WORK_ROOT


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/rollcall/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared root when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def work_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy steps whose input is small in bytes (page parsing, block self-joins).

    Adaptive execution merges shuffle partitions by size, which would leave such a
    step in one task; an explicit count keeps every core busy.  It follows the
    cluster's own parallelism and shuffle settings.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism * 2, shuffle)


def direct_partitions(spark: SparkSession) -> int:
    """Partitions for a shuffle of plain rows that no aggregate has shrunk.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a task writes such rows
    straight to files; beyond, it gathers all rows that it reads in memory to sort them.
    """
    limit = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(work_partitions(spark), limit) if limit > 0 else work_partitions(spark)
