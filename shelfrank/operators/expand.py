"""Operators for exploding, packing and replicating rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode `array_col` into one row per element, with its zero-based position.

    Uses an outer explode because a plain one makes Spark infer a non-empty filter and push it below
    the projection that computes the array, which then parses every row three times.
    """
    exploded = df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, element_col)
    )
    return exploded.filter(F.col(position_col).isNotNull()).drop(array_col)


def pack_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect `columns` into parallel arrays, grouping by all other columns.

    The grouping columns are then stored and shuffled once per group. A group must fit in one row.
    """
    group_cols = df.drop(*columns).columns
    grouped = df.groupBy(*group_cols).agg(
        F.collect_list(F.struct(*columns)).alias("_rows")
    )
    return grouped.select(
        *group_cols, *(F.col("_rows")[column].alias(column) for column in columns)
    )


def unpack_rows(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Invert `pack_rows`. Column pruning skips unused arrays, except for the first."""
    first_col, *other_cols = columns
    exploded = explode_with_position(
        packed.withColumnRenamed(first_col, "_all"), "_all", "_nth", first_col
    )
    return exploded.withColumns(
        {column: F.get(column, "_nth") for column in other_cols}
    ).drop("_nth")


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str = "copy_no", chunk_size: int = 10_000
) -> DataFrame:
    """Replicate each row `count_col` times, with a zero-based copy index in `index_col`.

    Rows with more than `chunk_size` copies are split into chunks and repartitioned before being
    exploded. All other rows are exploded without a shuffle.
    """
    num_copies = F.col(count_col).cast("bigint")
    # Set the partition count explicitly, or AQE would coalesce the chunks while they are still tiny.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def explode_range(start: Column, stop: Column) -> Column:
        return F.explode(F.sequence(start, stop - 1))

    unchunked = df.filter(num_copies.between(1, chunk_size)).withColumn(
        index_col, explode_range(F.lit(0), num_copies)
    )
    start = F.col("_chunk_start")
    chunked = (
        df.filter(num_copies > chunk_size)
        .withColumn(
            "_chunk_start",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size))),
        )
        .repartition(num_partitions)
        .withColumn(
            index_col, explode_range(start, F.least(start + chunk_size, num_copies))
        )
        .drop("_chunk_start")
    )
    return unchunked.unionByName(chunked).drop(count_col)
