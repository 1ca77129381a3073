"""Recommended Spark configuration for these jobs. The jobs also work in any other session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark clean up its checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Shuffled counts are small but costly to process, so coalesce partitions less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Many jobs share their first stages, so the generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, the default manager spawns shell commands for every file rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# A cluster may still be scaling up when a stream starts, and state cannot be repartitioned later.
_MIN_CLUSTER_PARTITIONS = 200

_session_start_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("digitlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings while a streaming query starts.

    The query retains these settings. State is stored in RocksDB, with the partition count based
    on the number of cores, since adaptive query execution cannot repartition it.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults = {
            "spark.sql.shuffle.partitions": str(num_cores),
            **_CHECKPOINT_MANAGER_SETTINGS,
        }
    else:
        defaults = {
            "spark.sql.shuffle.partitions": str(max(num_cores, _MIN_CLUSTER_PARTITIONS))
        }
    defaults.update(_ROCKSDB_STATE_SETTINGS)

    with _session_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
