"""Spark session and workspace helpers.

Jobs that write tables or checkpoints put them under one workspace folder. On a
cluster that folder must be shared storage, so it is read from the session:
``pantry.workspace`` when set, else ``spark.checkpoint.dir``, else the
SparkContext checkpoint folder. Only a local master may fall back to a fresh
folder of its own, because there the driver is the only machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "pantry.workspace"
# A task that sorts or groups rows in memory is given about this many at most, and no task fewer than the second.
MOST_ROWS, FEWEST_ROWS = 250_000, 25_000


def build_session(app_name: str = "pantry", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: AQE with skew splitting, UTC, no UI.

    Checkpoint files are cleaned once their data is no longer referenced, and
    streaming state lives in RocksDB so large keyed state spills to disk.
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
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs.

    A local session without any setting gets a new folder, which is also made
    its checkpoint folder; a cluster session without a setting is an error.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="pantry-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = conf_dir or workspace(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base.rstrip('/')}/checkpoints")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the workspace for one job run."""
    return "/".join([workspace(spark), *parts, uuid.uuid4().hex[:12]])


def partitions_for(rows: DataFrame) -> int:
    """In how many partitions to sort or group `rows`, so that the memory of a task does not grow with the table.

    Up to ``MOST_ROWS`` in each, it is the session's number of shuffle partitions. Partitions sized by
    their shuffled bytes would not do: these tables compress so well that 64 MB unfold to gigabytes.
    """
    n = rows.count()
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-n // MOST_ROWS), min(usual, n // FEWEST_ROWS))
