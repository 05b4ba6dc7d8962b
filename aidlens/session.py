"""Spark session settings and the shared working folder.

Jobs that write tables (the analysis table, text exports, streaming checkpoints, curated snapshots) put them under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must name shared storage (HDFS, object store)
so that any executor, and a restarted job, sees the same files. Only a local-mode session without the setting gets a
fresh temporary folder, which keeps single-machine runs and tests self-contained.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that matter for these jobs at scale: adaptive execution re-plans joins at runtime from real sizes
# (broadcasting only sides that are measured small), coalesces tiny shuffle partitions and splits skewed ones.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "aidlens", **conf: str) -> SparkSession:
    """Return a session with the library's settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, from ``spark.checkpoint.dir``.

    A local-mode session without the setting uses Spark's checkpoint folder, a new temporary one if none is set, so that
    later calls agree. Any other session without it is an error: a machine-local folder would not survive a lost executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aidlens-"))
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Spark's reliable checkpoints at :func:`shared_dir` if nothing else has; returns that folder."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder and return a DataFrame reading it.

    Used for small tables that several later steps reuse (control panel, model panels, fitted coefficients): they
    are computed once, later plans stay short, and a lost executor re-reads the files instead of recomputing the
    lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run's output under :func:`shared_path`; names sort by start time."""
    return shared_path(spark, *parts, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_finished(spark: SparkSession, pattern: str) -> str:
    """The last folder by name among those that match ``pattern`` and whose write has finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    if not len(found):
        raise FileNotFoundError(f"no finished run in {pattern}")
    return max(status.getPath().getParent().toString() for status in found)


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`shared_dir`."""
    return "/".join([shared_dir(spark), *parts])
