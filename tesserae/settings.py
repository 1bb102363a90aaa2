"""Spark settings the jobs are designed for on a large cluster.

Adaptive execution re-plans every shuffle from measured sizes: it coalesces small partitions, turns
joins into broadcasts when one side turns out small, and splits skewed partitions of sort-merge
joins. Input splits and post-shuffle partitions are sized so one task's data fits in executor memory
with room to sort and spill. ``spark.sql.shuffle.partitions`` is an upper bound that adaptive
execution coalesces down, so it is set for the largest shuffle (about 256 MB per partition).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import SparkConf
from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for a shuffle of about ``shuffle_bytes`` (adaptive execution coalesces down)."""
    return max(1, -(-shuffle_bytes // target_bytes))


def builder_with_settings(builder: SparkSession.Builder, settings: dict[str, str] = SCALE_SETTINGS) -> SparkSession.Builder:
    """Apply ``settings`` to a session builder, keeping any value the submitter already set."""
    submitted = SparkConf()
    for key, value in settings.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    return builder


def input_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Total size of the files and folders that ``paths`` name; patterns are allowed."""
    total = 0
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(place) or [])
    return total


def size_shuffles(spark: SparkSession, paths: Iterable[str], target_bytes: int = TARGET_PARTITION_BYTES) -> None:
    """Raise the number of shuffle partitions to fit the input, unless the session was given a number.

    A stream keeps the number of its first run, which Spark stores in the stream's checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(max(int(spark.conf.get(key)), shuffle_partitions_for(input_bytes(spark, paths), target_bytes))))
