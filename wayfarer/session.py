"""Spark session settings for running the jobs on one machine.

On a cluster the session comes from the platform; these settings only matter
for local runs, tests and timing. Adaptive execution stays on everywhere: it
coalesces small shuffle partitions, splits skewed ones and can turn a
shuffle join into a broadcast once real sizes are known. Cluster sessions
running the streams should also use the RocksDB state store set here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "wayfarer") -> SparkSession:
    """A local session with the UI off, UTC time and adaptive execution."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        # Streaming state (seen reservation ids, running aggregates) lives in
        # RocksDB on local disk instead of the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
