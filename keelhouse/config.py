"""Session settings for running keelhouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every keelhouse session relies on: UTC wall-clock times, ANSI
# casts, and adaptive execution so that joins and windows re-plan from
# runtime sizes (partition coalescing, skewed-partition splitting).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "keelhouse", **extra: str) -> SparkSession:
    """Create (or reuse) a session with keelhouse's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Partitioning settings sized for an input of `input_bytes` on `total_cores`.

    Shuffles start with enough partitions that each holds about
    `partition_bytes` (at least three waves of tasks), and adaptive
    execution coalesces them down when a stage turns out smaller; scans
    split files into pieces of the same size.
    """
    partitions = max(total_cores * 3, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
    }
