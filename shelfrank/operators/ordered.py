"""Skew-resistant ordered window functions.

A plain window processes each group in a single task, which fails on hot keys such as a bot session
or a promoted item. These operators range-partition by the group keys and order columns, so a large
group spans consecutive partitions. Each partition is windowed independently and then combined with
one aggregate carried over from the group's preceding partitions.

The group keys and order columns together must uniquely identify a row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import or_zero
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
    among: Column | None = None,
) -> DataFrame:
    """Add `previous`, a struct of the `order` and `values` columns of the group's preceding row.

    If `among` is given, use the latest preceding row that satisfies it, as in an as-of join.
    """
    row = F.struct(*order, *values)
    candidate = row if among is None else F.when(among, row)
    return _aggregate_preceding_rows(
        df, keys, order, candidate, F.max, F.coalesce, "previous"
    )


def with_earlier_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive running sum of `value_col` per group, starting at 0."""

    def add(local_sum: Column, carry_over: Column) -> Column:
        return or_zero(local_sum) + or_zero(carry_over)

    return _aggregate_preceding_rows(
        df, keys, order, F.col(value_col), F.sum, add, output_col
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    # Materialize so that every read below sees the same partition boundaries.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    preceding_frame = (Window.unboundedPreceding, -1)

    # Only a partition's last group can continue into the next, so both broadcasts hold at most
    # two rows per shuffle partition, regardless of data size.
    last_groups = partitioned.groupBy("_slice").agg(
        F.max(F.struct(*keys)).alias("group")
    )
    carry_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    carry_over = (
        lookup_join(
            partitioned, F.broadcast(last_groups.select("group.*")), keys, "left_semi"
        )
        .groupBy(*partition_keys)
        .agg(aggregate(value).alias("total"))
        .select(
            *partition_keys,
            aggregate(F.col("total")).over(carry_window).alias("_carried")
        )
    )

    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    windowed = partitioned.withColumn("_within", aggregate(value).over(local_window))
    return lookup_join(windowed, F.broadcast(carry_over), partition_keys).select(
        *df.columns, combine(F.col("_within"), F.col("_carried")).alias(output_col)
    )
