"""Helpers for running NumPy code on size-bounded slices of Spark's Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.support.arrays import offsets, run_start_mask
from shelfrank.llm.support.shipping import ship_library

# Small slices keep the working arrays in the CPU cache. Adding a fixed overhead to each row's
# size also bounds the number of rows per slice.
SLICE_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 256


def add_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `input_col` and add the results as the columns in `ddl`.

    Existing columns with the same names are replaced, and all others pass through. Values are
    never split, so a large value can push its slice over `slice_bytes`.
    """
    ship_library(df.sparkSession)
    added_schema = StructType.fromDDL(ddl)
    arrow_types = to_arrow_schema(added_schema).types
    base_df = df.drop(*added_schema.names)
    # Rename columns to their positions, since Arrow functions can't handle names with dots.
    positional_col = str(base_df.columns.index(input_col))
    renamed_df = base_df.toDF(*map(str, range(len(base_df.columns))))

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, positional_col, slice_bytes):
                results = zip(
                    func(batch_slice[positional_col]), arrow_types, strict=True
                )
                columns = [
                    *batch_slice.columns,
                    *(_as_arrow(values, dtype) for values, dtype in results),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, [*batch_slice.schema.names, *added_schema.names]
                )

    result_df = renamed_df.mapInArrow(
        append_columns, StructType([*renamed_df.schema, *added_schema])
    )
    return result_df.toDF(*base_df.columns, *added_schema.names)


def add_text_columns(
    df: DataFrame,
    func: Callable[[list[str]], Sequence],
    ddl: str,
    input_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `add_columns`, but pass Python strings to `func`. Nulls become empty strings."""
    df = df.withColumn(input_col, df[input_col].cast("string"))
    return add_columns(
        df, input_col, lambda column: func(to_str_list(column)), ddl, slice_bytes
    )


def map_shards(
    df: DataFrame,
    input_col: str,
    func: Callable[[int, pa.Table], Sequence],
    ddl: str,
    shard_bytes: int,
) -> DataFrame:
    """Apply `func` to each shard's id and rows, returning a DataFrame with schema `ddl`.

    A shard consists of consecutive rows of one partition, with about `shard_bytes` of data in
    `input_col`. There is no shuffle, rows are never split, and shard ids are globally unique.
    """
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(
            _iter_shards(batches, input_col, shard_bytes), first_shard_id
        ):
            yield from _as_table(func(shard_id, shard), schema).to_batches()

    return df.mapInArrow(process_partition, ddl)


def map_packed_rows(
    df: DataFrame, func: Callable[..., Sequence], ddl: str
) -> DataFrame:
    """Apply `func` to the values of each row (one packed shard), with output schema `ddl`."""

    def process_row(_: int, row: pa.Table) -> Sequence:
        return func(*(column[0].as_py() for column in row.columns))

    return map_shards(df, df.columns[-1], process_row, ddl, shard_bytes=1)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Sequence], ddl: str
) -> DataFrame:
    """Apply `func` to each group, with output schema `ddl`. Callers must bound the group size."""
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.groupBy(*keys).applyInArrow(
        lambda group: _as_table(func(group), schema), ddl
    )


def map_cogroups(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Sequence],
    ddl: str,
) -> DataFrame:
    """Like `map_groups`, but also pass `func` the rows of `other_df` with matching keys."""
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_cogroup(group: pa.Table, other_group: pa.Table) -> pa.Table:
        return (
            _as_table(func(group, other_group), schema)
            if len(group)
            else schema.empty_table()
        )

    return (
        df.groupBy(*keys)
        .cogroup(other_df.groupBy(*keys))
        .applyInArrow(process_cogroup, ddl)
    )


def to_bytes_list(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a column to a list of bytes, replacing nulls with empty bytes."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def to_str_list(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column as UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    return [value.decode(errors="replace") for value in to_bytes_list(column)]


def list_array(
    values: np.ndarray | pa.Array, list_offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        _as_arrow(list_offsets, pa.int32()), pa.array(values)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _row_sizes(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def _iter_shards(
    batches: Iterator[pa.RecordBatch], input_col: str, shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for batch_slice in _iter_slices(
            batch, input_col, min(shard_bytes, SLICE_BYTES)
        ):
            buffer.append(batch_slice)
            buffered_bytes += _row_sizes(batch_slice[input_col]).sum()
            if buffered_bytes >= shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_slices(
    batch: pa.RecordBatch, input_col: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    byte_offsets = offsets(_row_sizes(batch[input_col]))[:-1]
    slice_starts = np.flatnonzero(run_start_mask(byte_offsets // slice_bytes))
    for start, stop in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, stop - start)


def _as_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    typed_columns = zip(columns, schema.types, strict=True)
    return pa.table(
        [_as_arrow(values, dtype) for values, dtype in typed_columns], schema=schema
    )


def _as_arrow(values, dtype: pa.DataType) -> pa.Array:
    is_arrow = isinstance(values, pa.Array | pa.ChunkedArray)
    return values.cast(dtype) if is_arrow else pa.array(values, dtype)
