"""Unscaled item-level statistics: popularity, rank and audience.

Each statistic is pre-aggregated by item and a secondary key (user or rank) to mitigate skew by
spreading a hot item's rows across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.features.attribution import SESSION_ITEM_KEYS
from shelfrank.features.impressions import exclude_test_split
from shelfrank.functions.numbers import clamp
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.operators.shrinkage import Shrinkage
from shelfrank.storage.scratch import materialize

EVENT_COUNTS = ("n_views", "n_clicks", "n_purchases")
RANK_STATISTICS = ("mean_rank", "max_rank", "min_rank", "median_rank")
AUDIENCE_FEATURES = ("attributed_viewers", "attributed_buyers")
POPULARITY_FEATURES = (
    "item_view_count",
    "item_click_count",
    "item_purchase_count",
    "item_unique_viewers",
)


def count_item_events(
    views: DataFrame, clicks: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count views, clicks and purchases per item across all traffic. Supports streaming input."""
    events = _union_item_events(views, clicks, purchases)
    return events.groupBy("item_id").agg(*(F.sum(c).alias(c) for c in EVENT_COUNTS))


def compute_item_popularity(
    views: DataFrame, clicks: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute event counts and exact `unique_viewers` per item. Anonymous viewers count as one."""
    sums = [F.sum(c).alias(c) for c in EVENT_COUNTS]
    per_user = (
        _union_item_events(views, clicks, purchases)
        .groupBy("item_id", "viewer")
        .agg(*sums)
    )
    return per_user.groupBy("item_id").agg(
        *sums, F.expr("count_if(n_views > 0) AS unique_viewers")
    )


def build_rank_histogram(impressions: DataFrame) -> DataFrame:
    """Count `impressions` per item and rank score, excluding test searches.

    A score is a ratio of two list positions, so the maximum list length bounds the number of bins
    per item.
    """
    by_score = exclude_test_split(impressions).groupBy("item_id", "rank_score")
    return by_score.agg(F.count("*").alias("impressions"))


def compute_rank_statistics(
    histogram: DataFrame, keys: Sequence[str] = ("item_id",)
) -> DataFrame:
    """Compute the impression count and the mean, max, min and exact median rank score per key."""
    cumulative_window = Window.partitionBy(*keys).orderBy("rank_score")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scored_count = F.expr("nvl2(rank_score, impressions, 0)")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(scored_count).over(cumulative_window),
            "total": F.sum(scored_count).over(full_window),
        }
    )
    # The midpoint falls either inside one bin or between two bins, whose scores are then averaged.
    is_median_bin = F.expr("total BETWEEN 2 * (up_to - impressions) AND 2 * up_to")
    return cumulative.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.try_divide(F.expr("sum(rank_score * impressions)"), F.max("total")).alias(
            "mean_rank"
        ),
        F.max("rank_score").alias("max_rank"),
        F.min("rank_score").alias("min_rank"),
        F.avg(F.when(is_median_bin, F.col("rank_score"))).alias("median_rank"),
    )


def get_full_funnel_items(
    rank_stats: DataFrame, views: DataFrame, clicks: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return popularity and rank features for items in `rank_stats` with all three event types."""
    counts = compute_item_popularity(views, clicks, purchases).filter(
        F.least(*EVENT_COUNTS) > 0
    )
    return counts.join(rank_stats, "item_id").selectExpr(
        "item_id",
        "n_views AS item_view_count",
        "n_clicks AS item_click_count",
        "n_purchases AS item_purchase_count",
        "unique_viewers AS item_unique_viewers",
        *(f"{statistic} AS item_{statistic}" for statistic in RANK_STATISTICS),
    )


def compute_viewed_rank(viewed_impressions: DataFrame) -> DataFrame:
    """Compute the count and mean rank score of viewed impressions per item."""
    return viewed_impressions.groupBy("item_id").agg(
        F.count("*").alias("viewed_impressions"),
        F.avg("rank_score").alias("item_viewed_rank"),
    )


def compute_smoothed_viewed_rank(
    impressions: DataFrame, viewed_impressions: DataFrame
) -> DataFrame:
    """Compute a shrinkage estimate of the viewed rank for every item in `impressions`.

    The raw `item_viewed_rank` is noisy for rarely viewed items, so `smoothed_viewed_rank` shrinks
    it toward the `expected_rank` of items with the same mean `shown_rank`. The raw value's weight,
    `own_weight`, depends on `scored_views`. The result is in [0, 1] and is null only if no item
    was viewed. Single-item lists have no rank score and are ignored.
    """
    scores = union_all(
        [
            impressions.selectExpr("item_id", "rank_score AS shown_score"),
            viewed_impressions.select("item_id", "rank_score"),
        ]
    )
    item_stats = materialize(
        scores.groupBy("item_id").agg(
            F.avg("shown_score").alias("predictor"),
            F.count("rank_score").alias("size"),
            F.avg("rank_score").alias("mean"),
            F.var_samp("rank_score").alias("variance"),
        )
    )
    smoothed = Shrinkage.fit(item_stats).apply(item_stats)
    return smoothed.select(
        "item_id",
        F.col("predictor").alias("shown_rank"),
        F.col("size").alias("scored_views"),
        F.col("mean").alias("item_viewed_rank"),
        F.col("expected").alias("expected_rank"),
        "own_weight",
        F.when(F.isnotnull("blend"), clamp("blend", 0.0, 1.0)).alias(
            "smoothed_viewed_rank"
        ),
    )


def count_attributed_users(
    impressions: DataFrame, views: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Count distinct `viewers` and `buyers` per item, within the sessions where it was shown.

    `impressions` must have the `viewed` and `purchased` flags. Anonymous users and impressions
    without an event together count as one user, so both counts are at least 1.
    """
    viewers = views.selectExpr(
        *SESSION_ITEM_KEYS, "user_id", "true AS viewer", "false AS buyer"
    )
    buyers = purchases.selectExpr(
        *SESSION_ITEM_KEYS, "user_id", "false AS viewer", "true AS buyer"
    )
    visited_keys = (
        impressions.filter("viewed OR purchased").select(*SESSION_ITEM_KEYS).distinct()
    )
    users = lookup_join(
        viewers.unionByName(buyers), visited_keys, SESSION_ITEM_KEYS, "left_semi"
    ).drop("session_id")
    null_user_rows = impressions.selectExpr(
        "item_id",
        "bigint(NULL) AS user_id",
        "NOT viewed AS viewer",
        "NOT purchased AS buyer",
    )
    return (
        users.unionByName(null_user_rows)
        .groupBy("item_id", "user_id")
        .agg(F.bool_or("viewer").alias("viewer"), F.bool_or("buyer").alias("buyer"))
        .groupBy("item_id")
        .agg(F.count_if("viewer").alias("viewers"), F.count_if("buyer").alias("buyers"))
    )


def build_audience_features(
    impressions: DataFrame, views: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return `count_attributed_users` with its count columns renamed to `AUDIENCE_FEATURES`."""
    return count_attributed_users(impressions, views, purchases).toDF(
        "item_id", *AUDIENCE_FEATURES
    )


def _union_item_events(
    views: DataFrame, clicks: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Union the three event logs, with a 0/1 indicator column per event type."""

    def encode_event_type(
        events: DataFrame, count_column: str, viewer_expr: str = "bigint(NULL)"
    ) -> DataFrame:
        indicators = [f"{int(c == count_column)} AS {c}" for c in EVENT_COUNTS]
        return events.selectExpr("item_id", f"{viewer_expr} AS viewer", *indicators)

    return (
        encode_event_type(views, "n_views", viewer_expr="user_id")
        .unionByName(encode_event_type(clicks, "n_clicks"))
        .unionByName(encode_event_type(purchases, "n_purchases"))
    )
