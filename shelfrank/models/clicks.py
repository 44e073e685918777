"""Predict an impression's click probability as a product of lifts.

A lift is the ratio of a group's observed clicks to the clicks expected from the preceding lifts,
which corrects item lifts for position bias. Lifts are shrunk towards 1, which is also the default
for groups with no training data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.attribution import build_impressions_with_clicks
from shelfrank.features.products import with_product_features
from shelfrank.functions.numbers import clamp
from shelfrank.models.holdout import held_out_search
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize

# Grouping keys and prior strength for each lift, from coarsest to finest. Prior strength is the
# number of expected clicks at which a group's own data and the prior have equal weight.
_LIFTS = (
    (["depth"], 1.0),
    (["name_match", "price_level"], 20.0),
    (["item_id"], 8.0),
)
_PROBABILITY_RANGE = (1e-6, 0.98)


def predict_clicks(
    searches: DataFrame, clicks: DataFrame, products: DataFrame
) -> DataFrame:
    """Return all impressions with `clicked`, `held_out` and `click_probability` strictly in (0, 1).

    Clicks from held-out searches are excluded from training.
    """
    impressions = with_product_features(
        build_impressions_with_clicks(searches, clicks), products
    )
    df = materialize(
        impressions.withColumn("held_out", held_out_search()).selectExpr(
            "query_id",
            "position",
            "item_id",
            "clicked",
            "held_out",
            # Eight buckets per doubling keep top positions distinct and pool sparse, deeper ones.
            "int(8 * log2(position + 1)) AS depth",
            "int(8 * jaccard) AS name_match",
            "floor(price_log2 / 2) AS price_level",
        )
    )
    global_ctr = df.filter("NOT held_out").selectExpr(
        "(count_if(clicked) + 1) / (count(*) + 2)"
    )
    df = df.withColumn("expected", F.lit(global_ctr.first()[0]))
    for keys, prior_strength in _LIFTS:
        df = _with_lift(df, keys, prior_strength)

    probability = clamp("expected", *_PROBABILITY_RANGE).alias("click_probability")
    return df.select(
        "query_id", "position", "item_id", "clicked", "held_out", probability
    )


def _with_lift(df: DataFrame, keys: Sequence[str], prior_strength: float) -> DataFrame:
    lift = (F.count_if("clicked") + prior_strength) / (
        F.sum("expected") + prior_strength
    )
    lifts = materialize(
        df.filter("NOT held_out").groupBy(*keys).agg(lift.alias("lift"))
    )
    adjusted_ctr = F.expr("expected * coalesce(lift, 1)")
    return (
        lookup_join(df, lifts, keys).withColumn("expected", adjusted_ctr).drop("lift")
    )
