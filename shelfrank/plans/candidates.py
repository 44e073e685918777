"""Candidate features outside the standard 30: optional, leakage-free and graph features."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.features import graphs, history, items, optional
from shelfrank.features.attribution import (
    build_impressions_with_clicks,
    find_impressions_with_event,
    build_labelled_impressions,
)
from shelfrank.features.impressions import explode_results
from shelfrank.features.name_relevance import compute_name_relevance
from shelfrank.operators.neighbours import nearest_by_groups
from shelfrank.sources.parquet import ParquetTables


def masked_test_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank feature with the displayed order masked for test searches."""
    masked = optional.with_masked_rank(
        explode_results(ParquetTables(spark, data_dir).searches)
    )
    return masked.select("query_id", "position", "item_id", "masked_rank")


def term_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time from session start to click, view and purchase per search string."""
    return optional.string_event_times(_load_labelled_results(spark, data_dir))


def term_item_click_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean click time per search string and item, imputed for unclicked pairs."""
    return optional.pair_click_times(_load_labelled_results(spark, data_dir))


def term_has_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each search string ever led to a click, a view or a purchase."""
    return optional.string_history_flags(_load_labelled_results(spark, data_dir))


def term_item_flag_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, clicked, viewed and purchased impressions per search string and item."""
    return optional.pair_flag_counts(_load_labelled_results(spark, data_dir))


def clicks_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicked results of each keyword search."""
    tables = ParquetTables(spark, data_dir)
    return optional.search_click_counts(
        build_impressions_with_clicks(tables.searches, tables.clicks)
    )


def search_string_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search string's frequency, scaled to [0, 1]."""
    return optional.string_popularity(ParquetTables(spark, data_dir).searches)


def term_item_clicks_before_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks for each impression's string and item on prior days, avoiding label leakage."""
    tables = ParquetTables(spark, data_dir)
    features = history.with_prior_clicks(
        explode_results(tables.searches), tables.clicks
    )
    return features.select(
        "query_id", "position", "item_id", "prior_impressions", "prior_clicks"
    )


def item_popularity_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time item popularity over the seven days before each search."""
    tables = ParquetTables(spark, data_dir)
    impressions = explode_results(tables.searches)
    return history.trailing_popularity(
        impressions, tables.views, tables.purchases, days=7
    )


def smoothed_viewed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viewed rank, smoothed for rarely viewed items and imputed for unviewed ones."""
    tables = ParquetTables(spark, data_dir)
    viewed = find_impressions_with_event(tables.searches, tables.views)
    return items.compute_smoothed_viewed_rank(explode_results(tables.searches), viewed)


def product_name_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each displayed product name's relevance to its search, weighting rare tokens highest."""
    tables = ParquetTables(spark, data_dir)
    return compute_name_relevance(tables.searches, tables.products)


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's prior views and purchases of each displayed item and its categories."""
    log = ParquetTables(spark, data_dir).log
    features = history.with_user_history(
        log.searches, log.views, log.purchases, log.categories
    )
    return features.drop("event_date")


def click_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search strings that lead to clicks on the same items, so they can share history."""
    tables = ParquetTables(spark, data_dir)
    return graphs.cluster_search_strings(tables.searches, tables.clicks)


def item_view_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score item popularity with PageRank over transitions between product pages."""
    return graphs.compute_item_pagerank(ParquetTables(spark, data_dir).views)


def _load_labelled_results(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ParquetTables(spark, data_dir)
    return build_labelled_impressions(
        tables.searches, tables.clicks, tables.views, tables.purchases
    )


def coviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by Jaccard similarity of their viewing sessions."""
    views = ParquetTables(spark, data_dir).views
    related = nearest_by_groups(
        views.selectExpr("item_id AS node", "session_id AS group"), k=10
    )
    return related.toDF(
        "item_id", "related_rank", "related_item_id", "shared_sessions", "jaccard"
    )
