"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One placeholder passenger holds a tenth of all legs. Without this, Spark
    # leaves its rows in one task whenever a grouping by passenger follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ids compress so well that the usual 64 MB hold six million rows, which take
    # gigabytes once they are grouped. Many small partitions, merged up to this
    # size, keep the memory of a task the same however large the tables are.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    # The same holds for files: a task that reads 128 MB of legs groups some ten million rows.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files of data no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "aerotrace",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster, leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def split_skewed_joins(spark: SparkSession) -> None:
    """Let a session made elsewhere split skewed passengers, unless it says otherwise."""
    name = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    if not spark.sparkContext.getConf().contains(name):
        spark.conf.set(name, DEFAULT_CONF[name])


def keep_tasks_small(spark: SparkSession) -> None:
    """Give a session made elsewhere the library's partition sizes, unless it has its own."""
    for name in ("spark.sql.adaptive.advisoryPartitionSizeInBytes",
                 "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                 "spark.sql.files.maxPartitionBytes"):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, DEFAULT_CONF[name])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Raises when neither is set, since a machine-local fallback would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/aerotrace/{purpose}-{uuid.uuid4().hex}"


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
