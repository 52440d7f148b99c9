"""SparkSession factories with configuration tuned for this library."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loops and micro-batches rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Streaming state spills to disk instead of filling the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Listing local directories on the driver is faster than scheduling a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    # Hadoop's default rename implementation spawns several shell processes per local file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Share one class loader across sessions so that restarted streams do not recompile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep all cores busy when a small table is written as many small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session for ``spark-submit``, which supplies the master, resource sizing and shared directory."""
    return _build_session({**CLUSTER_SETTINGS, **(settings or {})})


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _build_session(
        {**LOCAL_SETTINGS, **parallelism_settings, **(settings or {})}
    )


def _build_session(settings: Mapping[str, str]) -> SparkSession:
    return (
        SparkSession.builder.appName("sliceworks")
        .config(map={**COMMON_SETTINGS, **settings})
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
