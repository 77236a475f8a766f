"""Session helpers and the shared work folder.

Jobs that materialise intermediate tables or keep streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be visible to every executor (HDFS, S3, a shared mount); a
machine-local temporary folder is never used here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UNKNOWN_PROVINCE = "未知"  # label for codes the province table cannot name ("unknown")


def local_session(app: str = "logtally", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured for small runs and tests (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def cluster_settings(executor_cores_total: int) -> dict[str, str]:
    """Settings suited to large topic archives (tens of TB, ~1 KB records).

    * Input splits of 256 MB keep the per-task JSON parse long enough to
      amortise scheduling, while a task still fits comfortably in memory.
    * Shuffles start wide (4 partitions per core) and adaptive execution
      coalesces them to ~256 MB and splits skewed partitions, so one hot
      province, ad or user does not pin a task.
    * Streaming state lives in RocksDB with changelog checkpointing, so large
      running tables (word totals, de-duplication keys) stay off the JVM heap
      and checkpoints write only what changed.
    """
    return {
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(4 * executor_cores_total),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Uses ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). Raises when neither is set, rather
    than falling back to a local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that keep state or write "
            "intermediate tables need a folder shared by all executors")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/logtally/{job}/run-{uuid.uuid4().hex[:12]}"
