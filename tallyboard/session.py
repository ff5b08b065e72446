"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Runs and increments repeat the same plans, which overflow the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a task write valid and rejected rows concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyboard")
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses all cores, even if the cluster has not scaled up yet."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it for checkpoints if none is set.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode, where all tasks
    share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyboard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/tallyboard/{prefix}-{uuid.uuid4().hex}"
