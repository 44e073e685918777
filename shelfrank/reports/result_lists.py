"""Result list reports: entries rejected when lists are exploded, and churn over time.

Every rank feature is a mean over list positions, so its accuracy depends on complete lists, and
it only reflects the current ranking while the lists remain stable.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.features.impressions import filter_keyword_searches
from shelfrank.functions.results import (
    position_discount,
    invalid_entry_reason,
    has_invalid_entry,
)
from shelfrank.operators.expand import explode_with_position
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize

_STRING_DAY_KEYS = ["search_tokens", "event_date"]


def rejected_entries(searches: DataFrame) -> DataFrame:
    """Return each keyword result `entry` that yields no impression, with the reason in `fault`.

    `entry_no` is the zero-based index among all entries. `moved_items` counts the impressions below
    the entry, which each move up one position when it is dropped. Null or empty lists have no
    entries. Valid lists are filtered out during the scan and are never shuffled or exploded.
    """
    invalid_searches = filter_keyword_searches(searches).filter(
        has_invalid_entry() & (F.col("result_items") != "")
    )
    repartitioned = invalid_searches.repartition("query_id")
    result_lists = repartitioned.select(
        "query_id", F.split("result_items", ",").alias("entries")
    )
    reverse_entry_window = Window.partitionBy("query_id").orderBy(F.desc("entry_no"))
    return (
        explode_with_position(result_lists, "entries", "entry_no", "entry")
        .withColumn("fault", invalid_entry_reason("entry"))
        .withColumn(
            "moved_items", F.count_if(F.isnull("fault")).over(reverse_entry_window)
        )
        .filter("fault IS NOT NULL")
    )


def list_churn(impressions: DataFrame) -> DataFrame:
    """Compute result churn per search string and day, relative to `previous_date`.

    `previous_date` is the latest earlier day with impressions for the string. Each string's first
    day and undated searches are omitted. `items` counts the day's distinct items, `new_items` those
    not shown on `previous_date`, and `dropped_items` those shown then but not on the current day.
    Each item has a share of the day's position-discounted exposure (the `attention` column), and
    `churn` is the share that moved to other items: 0 for identical lists, 1 for disjoint lists.

    Lists are never compared pairwise. Each string's impressions are first aggregated by day and
    item, so both windows hold at most one row per day, however frequent the string is.
    """
    exposures = materialize(
        impressions.filter("event_date IS NOT NULL")
        .groupBy(*_STRING_DAY_KEYS, "item_id")
        .agg(
            F.sum(position_discount()).alias("attention"),
            F.expr("count_if(position = 0) AS at_top"),
        )
    )
    search_string_window = Window.partitionBy("search_tokens").orderBy("event_date")
    daily_totals = (
        exposures.groupBy(*_STRING_DAY_KEYS)
        .agg(
            F.sum("at_top").alias("searches"),
            F.count("*").alias("items"),
            F.sum("attention").alias("total"),
        )
        .withColumn("previous_date", F.lag("event_date").over(search_string_window))
        .withColumn("previous_items", F.lag("items").over(search_string_window))
    )

    item_window = Window.partitionBy("search_tokens", "item_id").orderBy("event_date")
    is_retained = F.lag("event_date").over(item_window) == F.col("previous_date")
    retained_share = F.when(
        is_retained, F.least("share", F.lag("share").over(item_window))
    )
    return (
        lookup_join(exposures, daily_totals, _STRING_DAY_KEYS)
        .withColumn("share", F.expr("attention / total"))
        .withColumn("kept_share", retained_share)
        .filter("previous_date IS NOT NULL")
        .groupBy(
            *_STRING_DAY_KEYS, "previous_date", "searches", "items", "previous_items"
        )
        .agg(
            F.expr("items - count(kept_share) AS new_items"),
            F.expr("previous_items - count(kept_share) AS dropped_items"),
            F.expr("greatest(1 - coalesce(sum(kept_share), 0), 0) AS churn"),
        )
        .drop("previous_items")
    )
