"""Session settings and the shared folder jobs write through.

On a cluster, intermediate tables and stream checkpoints must live in shared
storage that survives the loss of any executor.  The folder is the one the
cluster names in ``spark.checkpoint.dir``; nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for large inputs.  Adaptive execution re-plans shuffles from
# runtime sizes: every shuffle starts with many partitions (so the first
# aggregate over a very large log never builds oversized hash tables) and is
# coalesced toward the advisory size, skewed join partitions are split, and
# a join side is broadcast only when its measured size is under the
# threshold.  Scan splits of 256 MB keep task counts manageable on large
# Parquet or text inputs.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state of every (ad, site, guid) key lives in RocksDB on the
    # executors' disks, checkpointed as changelogs rather than full copies.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark delete checkpoint files of DataFrames that are no longer
    # referenced, so a long-running driver does not pile them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str, master: str | None = None) -> SparkSession:
    """A session with the scale settings; ``master`` may be None when the
    launcher already chose one.  A session already active in this process is
    returned as it is, its settings untouched."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder in shared storage"
        )
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/adfreq/{name}-{uuid.uuid4().hex}"
