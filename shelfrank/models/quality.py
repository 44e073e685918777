"""Predict a search's quality score from its query string using hierarchical shrinkage.

The weight of a query's own scores increases with their count. The rest of its estimate, or all of
it for an unlabelled query, comes from other queries that share its tokens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.searches import join_search_quality
from shelfrank.functions.numbers import clamp
from shelfrank.functions.tokens import normalized_tokens
from shelfrank.models.holdout import held_out
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize

# Number of observations at which a query's or token's own data and the prior have equal weight.
_STRING_PRIOR_STRENGTH = 1.0
_TOKEN_PRIOR_STRENGTH = 1.0

# Fallback prediction when there is no training data.
_NEUTRAL_SCORE = 0.5


def predict_quality(searches: DataFrame, quality: DataFrame) -> DataFrame:
    """Return every keyword search with `qndcg`, `held_out` and a `predicted_ndcg` in [0, 1].

    Scores from held-out searches are excluded from training.
    """
    search_quality = join_search_quality(searches, quality).withColumn(
        "held_out", held_out("query_id", "NOT is_test AND qndcg IS NOT NULL")
    )
    query_stats = materialize(
        search_quality.groupBy("search_tokens").agg(
            F.expr("count_if(NOT held_out) AS scores"),
            F.expr("sum(if(held_out, 0, qndcg)) AS total"),
        )
    )
    predictions = lookup_join(
        search_quality, _predict_string_ndcg(query_stats), ["search_tokens"]
    )
    return predictions.select("query_id", "qndcg", "held_out", "predicted_ndcg")


def _predict_string_ndcg(query_stats: DataFrame) -> DataFrame:
    """Predict NDCG per query string from its training score count (`scores`) and sum (`total`)."""
    mean = query_stats.selectExpr("try_divide(sum(total), sum(scores))").first()[0]
    mean = _NEUTRAL_SCORE if mean is None else mean
    query_weight = F.col("scores") / (F.col("scores") + _STRING_PRIOR_STRENGTH)
    query_effect = (F.col("total") - mean * F.col("scores")) / (
        F.col("scores") + _STRING_PRIOR_STRENGTH
    )

    query_tokens = query_stats.withColumn(
        "token", F.explode(normalized_tokens("search_tokens"))
    )
    token_stats = query_tokens.groupBy("token").agg(
        F.sum(query_weight).alias("token_trust"),
        F.sum(query_effect).alias("token_effect"),
    )
    # Leave-one-out (LOO): subtract the query from its token sums to avoid double-counting scores.
    loo_weight = F.col("token_trust") - query_weight
    loo_effect = (F.col("token_effect") - query_effect) / (
        loo_weight + _TOKEN_PRIOR_STRENGTH
    )
    prediction = F.avg(mean + query_effect + (1 - query_weight) * loo_effect)
    return (
        lookup_join(query_tokens, token_stats, ["token"])
        .groupBy("search_tokens")
        .agg(clamp(prediction, 0.0, 1.0).alias("predicted_ndcg"))
    )
