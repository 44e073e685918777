"""Scratch space under `spark.checkpoint.dir`, which survives the loss of any executor."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfrank.storage.files import resolve_hadoop_path, make_temporary_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_scratch_roots: dict[str, str] = {}
_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_saved_cleanup_configs: dict[SparkSession, list[str]] = {}
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    with _lock:
        checkpoint_dir = shared_folder(spark)
        if checkpoint_dir not in _scratch_roots:
            root = f"{checkpoint_dir.rstrip('/')}/shelfrank-{uuid4().hex}"
            make_temporary_folder(spark, root)
            _scratch_roots[checkpoint_dir] = root
    return f"{_scratch_roots[checkpoint_dir]}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str, compact: bool = False) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint. It also enables column and partition pruning
    downstream, and lets Spark plan joins from the table's actual size. Set `compact` to use zstd
    compression, which is worthwhile for text and wide rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    codec = "zstd" if compact else None
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _tables[materialized_df] = path
    _scope.get([]).append(materialized_df)
    return materialized_df


def materialize_with_shuffle_cleanup(
    df: DataFrame, *partition_by: str, compact: bool = False
) -> DataFrame:
    """Like `materialize`, but delete the shuffle files once the table is written."""
    with shuffles_removed(df.sparkSession):
        return materialize(df, *partition_by, compact=compact)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each action's shuffle files as soon as the action completes.

    Spark otherwise keeps them until garbage collection, so consecutive large shuffles accumulate
    on executor disks. The original setting is restored when the session's last such context exits.
    """
    with _lock:
        _saved_cleanup_configs.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _saved_cleanup_configs[spark].pop())
            if not _saved_cleanup_configs[spark]:
                del _saved_cleanup_configs[spark]


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed.

    Only DataFrames returned directly by `materialize` are affected; any others are ignored.
    """
    for table in tables:
        if path := _tables.pop(table, None):
            fs, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """On exit, release the scratch tables that this thread created within the context."""
    created_tables = []
    token = _scope.set(created_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        if keep_last and created_tables:
            _scope.get([]).append(created_tables.pop())
        release(*created_tables)


def store_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as table `name` in `folder`, overwriting any previous output, and read it back."""
    df.write.parquet(f"{folder}/{name}", mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
