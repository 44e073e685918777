"""Dataset profiling reports: size and comparison of the train and test splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.fan_out import matrix_blocks
from shelfrank.features.terms import TERM_ITEM_KEYS
from shelfrank.operators.joins import lookup_join
from shelfrank.schema import FEATURES
from shelfrank.storage.scratch import materialize


def feature_profile(matrix: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the range, mean, stddev and correlation with `relevance` per feature and split."""
    feature_values = matrix.filter("is_test IS NOT NULL").select(
        "is_test", "relevance", F.posexplode(F.array(*features)).alias("index", "value")
    )
    has_variance = F.expr("min(value) < max(value) AND min(relevance) < max(relevance)")
    correlation = F.expr(
        "try_divide(covar_pop(value, relevance), stddev_pop(value) * stddev_pop(relevance))"
    )
    return (
        feature_values.groupBy("is_test", "index")
        .agg(
            F.expr("if(is_test, 'test', 'train') AS split"),
            F.lit(list(features))[F.col("index")].alias("feature"),
            F.expr("index + 1 AS feature_no"),
            F.count("*").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("stddev_value"),
            F.when(has_variance, correlation).alias("label_correlation"),
        )
        .drop("is_test", "index")
    )


def training_coverage(impressions_with_clicks: DataFrame) -> DataFrame:
    """Count test impressions by training coverage of search string, item, pair and pair clicks."""
    pair_stats = materialize(
        impressions_with_clicks.filter("is_test IS NOT NULL")
        .groupBy(*TERM_ITEM_KEYS)
        .agg(
            F.expr("count_if(is_test) AS impressions"),
            F.expr("bool_or(NOT is_test) AS pair_seen"),
            F.expr("bool_or(NOT is_test AND clicked) AS pair_clicked"),
        )
    )
    test_pairs = pair_stats.filter("impressions > 0")
    for key, flag in {"search_tokens": "string_seen", "item_id": "item_seen"}.items():
        test_pairs = lookup_join(
            test_pairs,
            pair_stats.groupBy(key).agg(F.bool_or("pair_seen").alias(flag)),
            [key],
        )

    total_impressions = pair_stats.agg(F.sum("impressions")).scalar()
    return (
        test_pairs.groupBy("string_seen", "item_seen", "pair_seen", "pair_clicked")
        .agg(F.sum("impressions").alias("impressions"))
        .withColumn("impression_share", F.col("impressions") / total_impressions)
    )


def fan_out_sizes(labelled_impressions: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the size of the fan-out matrix without expanding any rows.

    Returns one row per `pair_rows` value (the number of event combinations for a search and item),
    with the number of such `impressions` and the `output_rows` they expand to. The matrix generates
    no other rows: searches without a session contribute to its statistics only as blocks.
    """
    return (
        matrix_blocks(labelled_impressions, categories, count_type="double")
        .filter("copies > 0")
        .groupBy(F.col("k").alias("pair_rows"))
        .agg(
            F.expr("count_if(counted_rows > 0) AS impressions"),
            F.expr("sum(copies) AS output_rows"),
        )
    )
