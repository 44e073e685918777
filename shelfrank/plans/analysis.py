"""Reports on data quality, ranking quality and visitor behaviour.

Clicks are withheld for test searches, so click-based reports cover training searches only.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.evaluation import metrics, rankings
from shelfrank.features.attribution import (
    build_impressions_with_clicks,
    build_judged_impressions,
    build_labelled_impressions,
)
from shelfrank.features.impressions import (
    explode_results,
    filter_test_split,
    filter_train_split,
)
from shelfrank.features.items import count_item_events
from shelfrank.features.matrix import build_features
from shelfrank.reports import behaviour, dataset, result_lists
from shelfrank.reports.integrity import integrity_report
from shelfrank.schema import QUALITY
from shelfrank.sources.delimited import write_table
from shelfrank.sources.parquet import ParquetTables
from shelfrank.storage.scratch import materialize, scratch_path


def log_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing data, orphans and duplicates that silently drop, null or fan out feature rows."""
    return integrity_report(ParquetTables(spark, data_dir).log)


def rejected_result_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report result list entries that yield no impression, with the reason and resulting shifts."""
    return result_lists.rejected_entries(ParquetTables(spark, data_dir).searches)


def result_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each search string's results change between consecutive active days."""
    return result_lists.list_churn(
        explode_results(ParquetTables(spark, data_dir).searches)
    )


def feature_profile_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 30 features in train and test, to spot dead features, drift and label leakage."""
    return dataset.feature_profile(build_features(ParquetTables(spark, data_dir).log))


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test impressions with training history for their search string, item and the pair."""
    tables = ParquetTables(spark, data_dir)
    return dataset.training_coverage(
        build_impressions_with_clicks(tables.searches, tables.clicks)
    )


def fan_out_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the fan-out matrix's projected size, to catch bot traffic that could fill a disk."""
    log = ParquetTables(spark, data_dir).log
    labelled = build_labelled_impressions(
        log.searches, log.clicks, log.views, log.purchases
    )
    return dataset.fan_out_sizes(labelled, log.categories)


def displayed_order_ndcg(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute NDCG for each training search's displayed order and write it to a quality file."""
    tables = ParquetTables(spark, data_dir)
    judged = build_judged_impressions(
        filter_train_split(tables.searches), tables.clicks, tables.purchases
    )
    scores = materialize(metrics.shown_order_ndcg(judged, "judgment"))
    output_path = output_dir or scratch_path(spark, "quality")
    write_table(scores.withColumnRenamed("ndcg", "qndcg"), QUALITY, output_path)
    return scores


def daily_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reciprocal rank, average precision and precision@10 for the displayed order."""
    tables = ParquetTables(spark, data_dir)
    return metrics.daily_click_metrics(_clicked_training(tables))


def single_feature_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the NDCG of ranking training search results by each raw feature on its own."""
    tables = ParquetTables(spark, data_dir)
    counts = count_item_events(tables.views, tables.clicks, tables.purchases)
    searches = filter_train_split(tables.searches)
    return rankings.compare_single_features(
        searches, tables.clicks, counts, tables.products
    )


def popularity_baseline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each test search's results by popularity, as a baseline for ranking models."""
    tables = ParquetTables(spark, data_dir)
    counts = count_item_events(tables.views, tables.clicks, tables.purchases)
    return rankings.rank_by_popularity(filter_test_split(tables.searches), counts)


def position_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click, view and purchase rates by position, to show position bias in the labels."""
    return behaviour.position_rates(_labelled_training(ParquetTables(spark, data_dir)))


def category_search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's conversion funnel from impressions to clicks, views and purchases."""
    tables = ParquetTables(spark, data_dir)
    return behaviour.category_funnel(_labelled_training(tables), tables.categories)


def abandoned_search_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search strings with zero results or zero clicks."""
    tables = ParquetTables(spark, data_dir)
    return behaviour.search_string_failures(
        filter_train_split(tables.searches), tables.clicks
    )


def top_items_per_search_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search string's ten most clicked items and their typical position, for boosting."""
    tables = ParquetTables(spark, data_dir)
    return behaviour.top_clicked_items(_clicked_training(tables))


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report query reformulation pairs and how often each leads to a click."""
    tables = ParquetTables(spark, data_dir)
    return behaviour.reformulations(filter_train_split(tables.searches), tables.clicks)


def catalog_token_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match search strings to all product names to find relevant products that were never shown."""
    tables = ParquetTables(spark, data_dir)
    return behaviour.catalog_matches(tables.searches, tables.products)


def _clicked_training(tables: ParquetTables) -> DataFrame:
    return build_impressions_with_clicks(
        filter_train_split(tables.searches), tables.clicks
    )


def _labelled_training(tables: ParquetTables) -> DataFrame:
    searches = filter_train_split(tables.searches)
    return build_labelled_impressions(
        searches, tables.clicks, tables.views, tables.purchases
    )
