"""Event counts per (search string, item) pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.scaling import minmax_scale
from shelfrank.storage.scratch import materialize

TERM_ITEM_KEYS = ["search_tokens", "item_id"]


def count_pair_events(
    impressions: DataFrame,
    count_columns: Sequence[str] = ("n_clicks", "n_views", "n_purchases"),
) -> DataFrame:
    """Sum `count_columns` per search string and item, over labelled impressions with a session."""
    by_pair = impressions.filter("session_id IS NOT NULL").groupBy(*TERM_ITEM_KEYS)
    return by_pair.agg(*(F.sum(c).alias(c) for c in count_columns))


def compute_scaled_pair_clicks(impressions: DataFrame) -> DataFrame:
    """Compute `term_item_clicks`, the min-max scaled click count per pair, keeping values above 0.

    Most pairs have no clicks, and scaling depends only on whether any such pair exists. If one
    does, the minimum is 0 and only clicked impressions are shuffled.
    """
    # Equal sets give equal sketches, so different estimates prove that some pair has no clicks.
    pair_hash = F.xxhash64(*TERM_ITEM_KEYS)
    estimates = impressions.filter("session_id IS NOT NULL").agg(
        F.approx_count_distinct(pair_hash),
        F.approx_count_distinct(F.when(F.col("n_clicks") > 0, pair_hash)),
    )
    num_pairs, num_clicked_pairs = estimates.first()
    has_unclicked_pairs = num_pairs != num_clicked_pairs

    impressions_to_count = (
        impressions.filter("n_clicks > 0") if has_unclicked_pairs else impressions
    )
    counts = count_pair_events(impressions_to_count, ["n_clicks"]).toDF(
        *TERM_ITEM_KEYS, "term_item_clicks"
    )
    scaled = minmax_scale(
        materialize(counts), ["term_item_clicks"], has_unclicked_pairs
    )
    return scaled.filter("term_item_clicks > 0")


def event_flag_aggregates() -> list[Column]:
    """Return aggregate expressions that count total, clicked, viewed and purchased impressions."""
    flags = ("clicked", "viewed", "purchased")
    counts = [F.count_if(flag).alias(f"{flag}_impressions") for flag in flags]
    return [F.count("*").alias("impressions"), *counts]
