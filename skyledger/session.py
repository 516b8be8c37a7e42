"""Spark session configuration tuned for the warehouse jobs.

These settings only affect performance; the jobs produce the same results on any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) splits shuffle partitions skewed by hot stations and years.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle data is several times smaller as Parquet, so use large partitions to avoid small files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A build compiles more stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Streaming state grows with key cardinality, so it must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    # Local mode runs in a single JVM, so use a larger heap and a throughput-oriented GC.
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -XX:InitialRAMPercentage=12 -XX:MetaspaceSize=512m"
    ),
    "spark.sql.shuffle.partitions": "8",
    # Local files are cheap to list and open, so parallelize even small inputs across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger")
    if master:
        builder = builder.master(master)
    mode_settings = (
        LOCAL_SETTINGS if master and master.startswith("local") else CLUSTER_SETTINGS
    )
    return builder.config(
        map={**SETTINGS, **mode_settings, **(settings or {})}
    ).getOrCreate()
