"""Spark session setup and performance tuning. None of these settings affect query results."""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Runtime settings, which can be applied to an existing session.
TUNING_SETTINGS = {
    # Readings compress more than 20x in Parquet. Based on file size alone, Spark would broadcast tables with
    # millions of rows and assign minutes of work to a single task.
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a few years of partitions on the driver is faster than launching a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.hive.gatherFastStats": "false",
    # Split skewed join partitions even if that adds a shuffle for a downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A Python worker holds several copies of a batch outside the JVM heap, so wide rows need small batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# About half a million stored readings, which need 100 to 300 MB of task memory to sort.
SPLIT_BYTES = 4 * 2**20
# About two million readings. A scan that feeds a shuffle of more than 200 partitions buffers all its rows in memory.
SCAN_BYTES = 16 * 2**20

# Additional settings for jobs that process readings. Spark's defaults would give each task millions of rows to sort.
READING_TUNING_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Avoid sorting by the partition columns when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_PARTITIONS = "spark.sql.files.minPartitionNum"

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The jobs run the same plans repeatedly, so cache their generated classes and share them across streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode one JVM runs every task, and Hadoop spawns a process for each file it writes.
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    + (" -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""),
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("isohyet").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return apply_default_settings(
        builder.config(map=dict(settings or {})).getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply ``settings`` as defaults, without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def size_tasks(spark: SparkSession, stored_bytes: int) -> None:
    """Scale parallelism to ``stored_bytes`` of compressed readings, so task size stays bounded as the input grows.

    The initial shuffle partition count is never lowered, since adaptive execution coalesces small partitions.
    If the session has a custom split size, it is preserved and the minimum number of splits is raised instead.
    """
    apply_default_settings(spark, READING_TUNING_SETTINGS)
    partitions = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    if (required := stored_bytes // SPLIT_BYTES) > int(partitions):
        spark.conf.set(_INITIAL_PARTITIONS, required)
    if spark.conf.get("spark.sql.files.maxPartitionBytes") != str(SPLIT_BYTES):
        cores = (
            spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
            or spark.sparkContext.defaultParallelism
        )
        if (required := math.ceil(stored_bytes / SCAN_BYTES)) > int(
            spark.conf.get(_MIN_PARTITIONS, None) or cores
        ):
            spark.conf.set(_MIN_PARTITIONS, required)
