"""Spark session settings the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for a local run; on a cluster the same keys belong in the job config.
LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cartlens") -> SparkSession:
    """A local session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


# Target bytes per shuffle partition and per scan split on a cluster.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
SCAN_SPLIT_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Spark settings sized for ``input_bytes`` of raw Parquet on ``cores`` executor cores.

    The session rollup shuffles about as many bytes as it reads, so the initial
    shuffle partition count is sized from the input at ~256 MB per partition
    (never below the core count); adaptive execution then coalesces small
    partitions and splits skewed ones at run time.
    """
    partitions = max(cores, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
    }
