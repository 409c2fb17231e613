"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution, Arrow batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 200_000


def build_session(master: str | None = None, app_name: str = "marketspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. On a cluster, jobs fail if it is
    not set, since a machine-local folder would not survive the loss of an
    executor. A local-mode session (one machine, nothing to lose) without the
    setting gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="marketspark-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path.rstrip("/")


def tasks_for_rows(spark: SparkSession, rows: int) -> int | None:
    """How many partitions keep a table's tasks at about ``ROWS_PER_TASK`` rows; None if one task could take all.

    Plans that add many columns need memory by the row, while Spark sizes its
    partitions by the few bytes that enter them.
    """
    if rows <= ROWS_PER_TASK:
        return None
    return max(2 * spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/marketspark/{name}-{uuid.uuid4().hex[:12]}"
