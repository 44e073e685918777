"""Jobs for the impressions and unscaled statistics (exact and approximate) used by the features."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.features import items, products, sketches
from shelfrank.features.attribution import (
    attribute_purchases_to_last_click,
    build_labelled_impressions,
    with_session_events,
)
from shelfrank.features.fan_out import event_combinations
from shelfrank.features.impressions import explode_results, filter_train_split
from shelfrank.features.searches import (
    FILL_FACTOR,
    join_search_quality,
    compute_session_statistics,
    compute_search_string_statistics,
)
from shelfrank.operators.scaling import apply_scaling, fit_scaling
from shelfrank.sources.parquet import ParquetTables
from shelfrank.storage.scratch import scratch_path, store_table


def keyword_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword search impressions with their position, rank and search context."""
    return explode_results(ParquetTables(spark, data_dir).searches).select(
        *("query_id", "position", "item_id"),
        *("session_id", "event_date", "search_tokens", "is_test"),
        *("rank_size", "rank_score"),
    )


def labelled_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions with event counts, first event times and both relevance labels."""
    tables = ParquetTables(spark, data_dir)
    return build_labelled_impressions(
        tables.searches, tables.clicks, tables.views, tables.purchases
    ).select(
        *("query_id", "position", "item_id"),
        *("n_clicks", "n_views", "n_purchases"),
        *("click_time", "view_time", "purchase_time"),
        *("relevance", "judgment"),
    )


def impressions_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out impressions to one row per click, view and purchase combination, then rank them."""
    tables = ParquetTables(spark, data_dir)
    return event_combinations(
        tables.searches, tables.clicks, tables.views, tables.purchases
    )


def last_click_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the search with the most recent preceding click."""
    tables = ParquetTables(spark, data_dir)
    return attribute_purchases_to_last_click(
        tables.purchases, tables.clicks, tables.searches
    )


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, clicks, purchases and distinct viewers per item across all traffic."""
    tables = ParquetTables(spark, data_dir)
    return items.compute_item_popularity(tables.views, tables.clicks, tables.purchases)


def item_rank_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search rank statistics per item, excluding the test set."""
    impressions = explode_results(ParquetTables(spark, data_dir).searches)
    return items.compute_rank_statistics(items.build_rank_histogram(impressions))


def item_attributed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users who viewed or bought each item in sessions where a search showed it."""
    tables = ParquetTables(spark, data_dir)
    views, purchases = tables.views, tables.purchases
    attributed = with_session_events(explode_results(tables.searches), views, purchases)
    return items.count_attributed_users(attributed, views, purchases)


def search_string_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, mean ranking quality and mean duration per search string."""
    tables = ParquetTables(spark, data_dir)
    return compute_search_string_statistics(
        join_search_quality(tables.searches, tables.quality)
    )


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyword search count, mean ranking quality and mean duration per session."""
    tables = ParquetTables(spark, data_dir)
    sessions = compute_session_statistics(
        join_search_quality(tables.searches, tables.quality)
    )
    return sessions.drop("last_search_tokens")


def result_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price level and spread of each result list."""
    tables = ParquetTables(spark, data_dir)
    return products.aggregate_list_prices(
        products.get_shown_products(tables.searches, tables.products)
    )


def train_fitted_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit imputation values and bounds on the train split, store them, and scale all searches."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "scaling")
    columns = ["duration", "qndcg", "query_size"]
    searches_with_quality = join_search_quality(tables.searches, tables.quality)
    scaling_params = store_table(
        fit_scaling(filter_train_split(searches_with_quality), columns, FILL_FACTOR),
        target_dir,
        "scaling",
    )
    return apply_scaling(searches_with_quality, scaling_params).selectExpr(
        "query_id", "is_test", *(f"{column} AS {column}_scaled" for column in columns)
    )


def approx_item_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers per item."""
    return sketches.estimate_viewers(ParquetTables(spark, data_dir).views)


def approx_item_rank_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each item's rank without keeping all its ranks."""
    return sketches.estimate_rank_quartiles(
        explode_results(ParquetTables(spark, data_dir).searches)
    )


def approx_frequent_term_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter (search string, item) pairs in impressions without counting every pair."""
    return sketches.find_frequent_pairs(
        explode_results(ParquetTables(spark, data_dir).searches)
    )


def approx_category_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches per category and use them to estimate monthly distinct sessions."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "reach")
    daily_sketches = sketches.build_daily_category_sketches(
        tables.views, tables.categories
    )
    return sketches.estimate_category_reach(
        store_table(daily_sketches, target_dir, "daily_sketches")
    )
