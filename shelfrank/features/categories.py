"""Category share features: the fraction of a result list that falls in each item's categories.

An impression counts once per row for its item in the categories table, including duplicates.
Uncategorized items are not counted. All windows in this module reuse one shuffle by search.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.features.attribution import QUERY_ITEM_KEYS
from shelfrank.features.impressions import repartition_by_source_size
from shelfrank.operators.joins import lookup_join


def count_category_assignments(categories: DataFrame) -> DataFrame:
    """Count the rows per item and category as `assignments`."""
    return categories.groupBy("item_id", "category_id").agg(
        F.count("*").alias("assignments")
    )


def category_share_of_list(search_keys: Sequence[str], weight: str = "1") -> Column:
    """Return a category's share of a search, for impressions joined to `count_category_assignments`."""
    search_window = Window.partitionBy(*search_keys).orderBy("category_id")
    category_frame = search_window.rangeBetween(Window.currentRow, Window.currentRow)
    full_frame = search_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted_sum = F.expr(f"sum(assignments * ({weight}))")
    return weighted_sum.over(category_frame) / weighted_sum.over(full_frame)


def with_category_shares(
    impressions: DataFrame, categories: DataFrame, weight: str = "1"
) -> DataFrame:
    """Return one row per impression and `category_id` of its item, with the `category_share`.

    `assignments` is the number of times the item is assigned to the category. All three columns
    are null for uncategorized items. `weight` is a SQL expression for each impression's weight.
    """
    categorized = lookup_join(
        impressions,
        count_category_assignments(categories).hint("shuffle_hash"),
        ["item_id"],
    )
    share = category_share_of_list(["query_id"], weight)
    return repartition_by_source_size(categorized, impressions, "query_id").withColumn(
        "category_share", share
    )


def with_largest_category_share(
    impressions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Deduplicate impressions and add the largest `category_share` among each item's categories."""
    grouped = with_category_shares(impressions, categories).groupBy(
        *impressions.columns
    )
    return grouped.agg(F.max("category_share").alias("category_share"))


def get_largest_category_share(
    impressions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the `category_id` with the top `category_share` per search and categorized item."""
    shares = with_category_shares(impressions, categories).filter(
        "category_id IS NOT NULL"
    )
    return _keep_largest_share(shares, QUERY_ITEM_KEYS).select(
        *QUERY_ITEM_KEYS, "category_id", "category_share"
    )


def _keep_largest_share(shares: DataFrame, keys: Sequence[str]) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("category_share"), "category_id"
    )
    return (
        shares.withColumn("nth", F.row_number().over(rank_window))
        .filter("nth = 1")
        .drop("nth")
    )
