"""Session settings and shared work locations.

Every job runs with the session time zone set to UTC, so that casting the
zone-less source timestamps to ``TIMESTAMP`` keeps their wall-clock values.
Intermediate tables (staged writes, round-trip tables, stream checkpoints)
go under the shared folder the cluster names in ``spark.checkpoint.dir``;
a machine-local temporary folder would vanish with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_AS_OF = "2024-02-25"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (the warehouse's wall clock)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is unset: set it to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared root for one run."""
    return f"{shared_root(spark)}/cyclestar/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new catalog identifier (namespace or table) for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Used where a plan would otherwise compute the same input several times
    (a self-join, or a small summary read by two branches): the input is
    computed once, and a lost executor re-reads the copy instead of
    recomputing its lineage. Runs a Spark job immediately.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_settings(shuffle_partitions: int = 8000,
                     partition_bytes: str = "256m") -> dict[str, str]:
    """Session settings the jobs are written for on a large cluster.

    Adaptive execution coalesces the deliberately high initial shuffle
    partition count down to ``partition_bytes`` per task, splits skewed join
    partitions, and picks broadcast joins from measured sizes. Streaming
    state (seen trip ids, window counters) lives in RocksDB so it can exceed
    executor memory. Apply with ``SparkSession.builder.config(key, value)``.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
