"""Join and union operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import or_zero
from shelfrank.storage.scratch import materialize

# Sentinel for open-ended ranges: more days from the Unix epoch than any valid date.
_UNBOUNDED_DAYS = 1 << 32


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` with few rows per key, using null-safe equality.

    `condition` is an optional additional join predicate.

    Use this for join keys that may be skewed, such as an item or a session. Adaptive query
    execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise splits skewed
    partitions across tasks. It can only split a join whose inputs both come directly from a shuffle
    and whose output partitioning isn't reused, which rules out a plain join to an aggregate on the
    same key. A null-safe join is partitioned on derived expressions, so it shares a shuffle with
    neither its inputs nor a downstream aggregate.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    join_condition = join_condition if condition is None else join_condition & condition
    return facts.join(dimension.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    day: str,
    since: str,
    page_size: int = 16,
) -> DataFrame:
    """Join each fact to the latest version of its key where `since` <= `day`.

    Both are date columns, with nulls ordered first. A key must have at most one version per date.
    Facts that predate all versions of their key get nulls.

    Each key's versions are split into pages, so a fact is compared with at most `page_size`
    versions. Its page is looked up in an index of start dates for all pages after the first. Only
    frequently updated keys are indexed, and their entries are bounded by the number of dates.
    Scans `facts` once and `versions` twice.
    """
    version_window = Window.partitionBy(*keys).orderBy(since)
    paged_versions = versions.withColumns(
        {
            "_from": _day_number(since),
            "_until": F.lead(_day_number(since), default=_UNBOUNDED_DAYS).over(
                version_window
            ),
            "_page": ((F.row_number().over(version_window) - 1) / page_size).cast(
                "int"
            ),
        }
    )
    page_starts = (
        paged_versions.filter("_page > 0")
        .groupBy(*keys, "_page")
        .agg(F.min("_from").alias("_from"))
    )
    page_index = materialize(
        page_starts.groupBy(*keys).agg(F.collect_list("_from").alias("_starts"))
    )

    fact_day = _day_number(day)
    page = or_zero(F.array_size(F.filter("_starts", lambda start: start <= fact_day)))
    paged_facts = (
        lookup_join(facts, page_index, keys).withColumn("_page", page).drop("_starts")
    )
    is_effective = (F.col("_from") <= fact_day) & (fact_day < F.col("_until"))
    joined = lookup_join(
        paged_facts, paged_versions, [*keys, "_page"], condition=is_effective
    )
    return joined.drop("_page", "_from", "_until")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _day_number(date_col: str) -> Column:
    return F.coalesce(F.unix_date(date_col), F.lit(-_UNBOUNDED_DAYS))
