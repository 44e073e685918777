"""Assign rows to contiguous, size-balanced shards using a global prefix sum of byte sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import or_zero
from shelfrank.storage.scratch import materialize

RECORD_OVERHEAD = 16


def with_size(docs: DataFrame, overhead: int = RECORD_OVERHEAD) -> DataFrame:
    """Add `size`: the UTF-8 byte length of `text` (0 if null) plus the per-record overhead."""
    return docs.withColumn(
        "size", or_zero(F.octet_length("text")).cast("long") + overhead
    )


def assign_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Add `shard` and `slot` to rows that have a `doc_id` and a `size` in bytes.

    Rows are ordered by id and their cumulative size is split into `num_shards` equal byte ranges.
    Each row is assigned to the range containing its midpoint. A shard's size therefore differs
    from the mean by at most the largest row, and a row larger than the mean shard size can leave
    a shard empty. `slot` is the consecutive, zero-based row index within a shard.

    Null ids sort first, and a null or negative size counts as 0. Rows with the same id, including
    exact duplicates, each get their own slot. Empty input gives an empty result. Existing `shard`
    and `slot` columns are replaced. All other columns go through two shuffles, so drop the text
    first if you only need the assignment.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df.drop("shard", "slot")
    # Materialize so that sampling for range partitioning doesn't recompute every text's size.
    keyed_df = materialize(
        df.select(
            F.col("doc_id").alias("id"),
            F.xxhash64(F.to_json(F.struct("*"))).alias("tie"),
            F.greatest(F.col("size").cast("long"), F.lit(0)).alias("bytes"),
            F.struct("*").alias("row"),
        )
    )
    # Materialize again so that totals and rows use the same partition bounds, even on task retries.
    partitioned_df = materialize(
        keyed_df.repartitionByRange("id", "tie").withColumn(
            "part", F.spark_partition_id()
        )
    )

    partition_window = Window.partitionBy("part").orderBy("id", "tie")
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_df = partitioned_df.join(
        F.broadcast(_partition_offsets(partitioned_df)), "part"
    ).withColumns(
        {
            "end": F.col("bytes_before") + F.sum("bytes").over(running_window),
            "number": F.col("rows_before") + F.row_number().over(partition_window),
        }
    )
    shard_sql = f"CAST(2 * end - bytes AS decimal(20)) * {num_shards} DIV (2 * greatest(all_bytes, 1))"
    shard_id = F.least(F.expr(shard_sql), F.lit(num_shards - 1)).cast("int")
    sharded_df = materialize(
        cumulative_df.select("row", "number", shard_id.alias("shard"))
    )

    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("number").alias("first"))
    joined_df = sharded_df.join(F.broadcast(shard_starts_df), "shard")
    return joined_df.select(
        "row.*", "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write Parquet to the new directory `path`, partitioned by `shard` and sorted by `slot`."""
    sharded_df = assign_shards(with_size(docs), num_shards)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _partition_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return each range partition's starting byte and row offsets, plus the global byte total."""
    totals_df = partitioned_df.groupBy("part").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    )
    ordered_window = Window.orderBy("part")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals_df.select(
        "part",
        or_zero(F.sum("bytes").over(preceding_window)).alias("bytes_before"),
        or_zero(F.sum("rows").over(preceding_window)).alias("rows_before"),
        F.sum("bytes").over(full_window).alias("all_bytes"),
    )
