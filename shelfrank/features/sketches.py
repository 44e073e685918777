"""Approximate aggregates using mergeable, bounded-size sketches, where exact ones are too costly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.impressions import exclude_test_split
from shelfrank.functions.periods import format_month
from shelfrank.operators.joins import lookup_join

# 2^13 HyperLogLog registers: a standard error of 1.2% in at most 8 KB; small sets are near exact.
_HLL_PRECISION = 13

# Number of intermediate groups that per-partition sketches are merged into before the final merge.
_MERGE_GROUPS = 64


def estimate_viewers(views: DataFrame) -> DataFrame:
    """Compute exact `n_views` and a `viewers_estimate` per item. Anonymous viewers count as one."""
    signed_in_count = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _HLL_PRECISION))
    anonymous_count = F.bool_or(F.isnull("user_id")).cast("bigint")
    return views.groupBy("item_id").agg(
        F.count("*").alias("n_views"),
        (signed_in_count + anonymous_count).alias("viewers_estimate"),
    )


def estimate_rank_quartiles(impressions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate rank score quartiles per item, excluding the test split.

    The relative error is 1 / `accuracy`.
    """
    quartiles = F.percentile_approx("rank_score", [0.25, 0.5, 0.75], accuracy)
    return (
        exclude_test_split(impressions)
        .filter("rank_score IS NOT NULL")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_scores"),
            quartiles[0].alias("rank_q1"),
            quartiles[1].alias("rank_median"),
            quartiles[2].alias("rank_q3"),
        )
    )


def find_frequent_pairs(impressions: DataFrame, share: float = 0.0005) -> DataFrame:
    """Find (search string, item) pairs with at least `share` of all impressions, in one pass.

    There are no false negatives. The frequent-items sketch overestimates a count by less than half
    of `share` times the number of impressions, so no pair below half of `share` is reported.
    """
    # The sketch's error is at most 3.5 / `capacity` of the total impression count.
    capacity = math.ceil(8 / share)
    num_candidates = math.ceil(2 / share)
    sketch = F.expr(
        f"approx_top_k_accumulate(concat(item_id, ',', search_tokens), {capacity})"
    )
    return (
        impressions.groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        # Spark can't combine zero sketches; group by a constant so that empty input yields no rows.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr("n", f"inline(approx_top_k_estimate(sketch, {num_candidates}))")
        .filter(F.col("count") >= F.col("n") * share)
        .selectExpr(
            "split(item, ',', 2)[1] AS search_tokens",
            "bigint(substring_index(item, ',', 1)) AS item_id",
            "count AS impressions_estimate",
        )
    )


def build_daily_category_sketches(views: DataFrame, categories: DataFrame) -> DataFrame:
    """Build an HLL sketch of viewing `sessions` per category and day.

    Views are pre-aggregated by item and day, so a hot item contributes only one row per day to the
    category join.
    """
    item_sketches = (
        views.filter("session_id IS NOT NULL AND event_date IS NOT NULL")
        .groupBy("item_id", "event_date")
        .agg(F.hll_sketch_agg("session_id", _HLL_PRECISION).alias("sessions"))
    )
    return (
        lookup_join(item_sketches, categories.distinct(), ["item_id"], "inner")
        .groupBy("category_id", "event_date")
        .agg(F.hll_union_agg("sessions").alias("sessions"))
    )


def estimate_category_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct sessions per category and `period` (month or 'all') from daily sketches."""
    period_sketches = daily_sketches.withColumn(
        "period", F.explode(F.array(format_month(), F.lit("all")))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sessions"))
    return period_sketches.groupBy("category_id", "period").agg(
        estimate.alias("sessions_estimate")
    )
