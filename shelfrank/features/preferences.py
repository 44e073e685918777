"""Pairwise click preferences: a clicked item is preferred to unclicked items ranked above it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.attribution import build_impressions_with_clicks


def build_preference_pairs(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count the `searches` that prefer `preferred_item_id` to `skipped_item_id`, per search string.

    `opposing_searches` counts the reverse preference. An item repeated in a list uses its first
    position. Both directions are counted in one aggregation to avoid a self-join.
    """
    impressions = build_impressions_with_clicks(searches, clicks)
    result_lists = impressions.groupBy("query_id", "search_tokens").agg(
        F.expr("sort_array(collect_list((position, item_id))).item_id AS items"),
        F.expr("collect_set(if(clicked, item_id, NULL)) AS clicked"),
    )
    # Shuffle each click with its skipped items before exploding them. This spreads the pairs of a
    # long, heavily clicked list across tasks and collapses identical searches for a popular string.
    prefix_expr = "slice(items, 1, int(array_position(items, preferred)))"
    skipped = F.expr(f"sort_array(array_except({prefix_expr}, clicked)) AS skipped")
    preferences = result_lists.withColumn("preferred", F.explode("clicked"))
    preferences = preferences.groupBy("search_tokens", "preferred", skipped).count()

    low_id = F.least("preferred", "skipped")
    high_id = F.greatest("preferred", "skipped")
    return (
        preferences.withColumn("skipped", F.explode("skipped"))
        .groupBy("search_tokens", low_id.alias("low"), high_id.alias("high"))
        .agg(
            F.expr("sum(if(preferred < skipped, count, 0)) AS for_low"),
            F.expr("sum(if(preferred > skipped, count, 0)) AS for_high"),
        )
        .selectExpr(
            "search_tokens",
            """stack(2, low, high, for_low, for_high, high, low, for_high, for_low)
               AS (preferred_item_id, skipped_item_id, searches, opposing_searches)""",
        )
        .filter("searches > 0")
    )
