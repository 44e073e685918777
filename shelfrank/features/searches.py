"""Search string and session statistics, and the search-level features derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.impressions import filter_keyword_searches
from shelfrank.functions.numbers import nan_to_null
from shelfrank.functions.tokens import token_count
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.scaling import fill_with_mean, minmax_scale

# Missing values are assumed to be below average and are imputed with this fraction of the mean.
FILL_FACTOR = 0.5

SEARCH_FEATURES = (
    "term_avg_ndcg",
    "term_avg_duration",
    "query_size",
    "session_queries",
    "session_avg_ndcg",
    "session_avg_duration",
)


def join_search_quality(searches: DataFrame, quality: DataFrame) -> DataFrame:
    """Return keyword searches with `query_size` (token count) and `qndcg` (null if unknown)."""
    scores = quality.select("query_id", nan_to_null("qndcg").alias("qndcg"))
    scored_searches = filter_keyword_searches(searches).join(scores, "query_id", "left")
    return scored_searches.withColumn("query_size", token_count("search_tokens"))


def compute_search_string_statistics(scored_searches: DataFrame) -> DataFrame:
    """Compute the search count, token count, mean NDCG and mean duration per search string."""
    return scored_searches.groupBy("search_tokens").agg(
        F.count("*").alias("searches"),
        token_count("search_tokens").alias("query_size"),
        F.count("qndcg").alias("judged"),
        F.avg("qndcg").alias("avg_ndcg"),
        F.avg("duration").alias("avg_duration"),
    )


def compute_session_statistics(scored_searches: DataFrame) -> DataFrame:
    """Compute the search count, mean NDCG, mean duration and last search string per session.

    Supports streaming input.
    """
    return (
        scored_searches.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("searches"),
            F.avg("qndcg").alias("avg_ndcg"),
            F.avg("duration").alias("avg_duration"),
            F.max_by("search_tokens", "query_id").alias("last_search_tokens"),
        )
    )


def build_search_context(searches: DataFrame, quality: DataFrame) -> DataFrame:
    """Compute the raw `SEARCH_FEATURES` for every keyword search, before imputation and scaling."""
    scored_searches = join_search_quality(searches, quality)
    string_stats = compute_search_string_statistics(scored_searches).selectExpr(
        "search_tokens",
        "query_size",
        "avg_ndcg AS term_avg_ndcg",
        "avg_duration AS term_avg_duration",
    )
    session_stats = compute_session_statistics(scored_searches).selectExpr(
        "session_id",
        "searches AS session_queries",
        "avg_ndcg AS session_avg_ndcg",
        "avg_duration AS session_avg_duration",
    )
    context = lookup_join(
        filter_keyword_searches(searches), string_stats, ["search_tokens"]
    )
    context = lookup_join(context, session_stats, ["session_id"])
    return context.select("query_id", "session_id", *SEARCH_FEATURES)


def impute_and_scale_search_features(context: DataFrame) -> DataFrame:
    """Impute and scale the `build_search_context` output, dropping searches without a session.

    Dropped searches still contribute to the means used to impute the search string features.
    `term_avg_ndcg` is not scaled because it is already in [0, 1].
    """
    imputed = fill_with_mean(
        context,
        dict.fromkeys(
            ["term_avg_ndcg", "term_avg_duration", "session_avg_ndcg"], FILL_FACTOR
        ),
        weights={"session_avg_ndcg": "1 / session_queries"},
    )
    columns_to_scale = [
        feature for feature in SEARCH_FEATURES if feature != "term_avg_ndcg"
    ]
    return minmax_scale(
        imputed.filter("session_id IS NOT NULL").drop("session_id"), columns_to_scale
    )
