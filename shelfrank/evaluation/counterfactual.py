"""Counterfactual evaluation: estimate a ranking's clicks from the clicks on the logged ranking.

An item can only be clicked if its position is examined. Inverse propensity scoring (IPS) therefore
weights each logged click by the examination probability of its new position divided by that of its
logged position. Weights are not clipped, which keeps the estimate unbiased; the standard error
shows the cost in variance.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.attribution import (
    QUERY_ITEM_KEYS,
    build_impressions_with_clicks,
)
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.sources.literal import literal_table
from shelfrank.storage.scratch import materialize


def estimate_click_gains(
    rankings: Mapping[str, DataFrame],
    searches: DataFrame,
    clicks: DataFrame,
    examination: DataFrame,
) -> DataFrame:
    """Compute `clicked_items`, `estimated_clicks` and `gain` per `ranking` and ranked search.

    Each ranking has a 1-based `new_rank` per `query_id` and `item_id`. `examination` holds the
    propensity of each 0-based `position`. Positions beyond its maximum use the last propensity; if
    it is empty, all positions are weighted equally. An item's logged position is its first
    occurrence, and repeated clicks count once. A click at a zero-propensity position can't be
    reweighted, so it gets weight 1.
    """
    propensities = materialize(examination.select("position", "examination"))
    max_position = propensities.agg(F.max("position")).first()[0] or 0
    clicked = build_impressions_with_clicks(searches, clicks).filter("clicked")
    logged_positions = clicked.groupBy(*QUERY_ITEM_KEYS).agg(
        F.expr(f"least(min(position), {max_position}) AS shown")
    )
    new_position = F.expr(f"least(new_rank - 1, {max_position}) AS new")
    ranked = union_all(
        ranking.select(F.lit(name).alias("ranking"), *QUERY_ITEM_KEYS, new_position)
        for name, ranking in rankings.items()
    )

    joined = ranked.join(logged_positions, QUERY_ITEM_KEYS, "left")
    for position_col in ("shown", "new"):
        joined = lookup_join(
            joined,
            propensities.toDF(position_col, f"{position_col}_chance"),
            [position_col],
        )
    weight = "nvl2(shown, coalesce(try_divide(new_chance, shown_chance), 1D), 0D)"
    return (
        joined.groupBy("ranking", "query_id")
        .agg(
            F.expr("count(shown) AS clicked_items"),
            F.expr(f"sum({weight}) AS estimated_clicks"),
        )
        .withColumn("gain", F.expr("estimated_clicks - clicked_items"))
    )


def summarize_click_gains(gains: DataFrame, ranking_names: Sequence[str]) -> DataFrame:
    """Aggregate `estimate_click_gains` into totals, mean gain and standard error per ranking."""
    total_cols = ["searches", "clicked_items", "estimated_clicks"]
    summary = gains.groupBy("ranking").agg(
        F.count("*").alias("searches"),
        *(F.sum(column).alias(column) for column in total_cols[1:]),
        F.avg("gain").alias("mean_gain"),
        F.expr("stddev_samp(gain) / sqrt(count(*)) AS std_error"),
    )
    all_rankings = literal_table(
        gains.sparkSession, zip(ranking_names), "ranking string"
    )
    return all_rankings.join(summary, "ranking", "left").fillna(0, total_cols)
