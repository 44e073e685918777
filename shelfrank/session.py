"""Spark session setup and tuning. Every job also runs without these settings."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Several copies of each Arrow batch are held off-heap, so batches of strings must be small.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}

SQL_DEFAULTS = {
    **ARROW_DEFAULTS,
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress so well that the default thresholds allow millions in one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Result lists grow 20x when exploded, so even small shuffle blocks justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Use a shuffled hash join to avoid sorting when all partitions of one side fit this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streams never drop late rows, so their state is unbounded and should be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# This much compressed shuffle data can hold close to a million narrow rows.
_SHUFFLED_BYTES_PER_TASK = 8 << 20

_lock = threading.Lock()
_saved_configs: dict[SparkSession, list[dict[str, str | None]]] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the Spark UI disabled.

    `settings` override all defaults in this module; spark-submit options override `SQL_DEFAULTS`.
    """
    startup_config = {
        "spark.app.name": "shelfrank",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single feature job generates more classes than the default codegen cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "2000",
        **(settings or {}),
    }
    spark = SparkSession.builder.config(map=startup_config).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply `defaults` to a running session, skipping keys that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily split scans into about `tasks` tasks and limit the shuffle partition size.

    Spark sizes tasks by compressed bytes, so large tables of narrow rows can put millions of rows
    into one sort or hash table, causing spills. This is a no-op if there are enough cores for all
    the tasks. The session's config is restored when its last `small_tasks` context exits.
    """
    if tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            tasks, shuffle_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_TASK,
    }
    with _lock:
        _saved_configs.setdefault(spark, []).append(
            {key: spark.conf.get(key, None) for key in settings}
        )
        for key, value in settings.items():
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key, value in _saved_configs[spark].pop().items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
            if not _saved_configs[spark]:
                del _saved_configs[spark]
