"""Jobs that load delivered files, merge corrections, and keep stored tables up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.features import catalog_history
from shelfrank.features.matrix import build_features
from shelfrank.functions.periods import UNDATED
from shelfrank.ingest import loads, merges
from shelfrank.ingest.daily_store import DailyImpressionStore
from shelfrank.ingest.rank_state import ItemRankState
from shelfrank.ingest.stored_log import refresh_log
from shelfrank.operators.concurrent import run_concurrently
from shelfrank.operators.joins import union_all
from shelfrank.schema import CLICKS, PRODUCTS, PURCHASES, SEARCHES, VIEWS
from shelfrank.sources.deliveries import LINE_ORDER, parse_lines, valid_lines
from shelfrank.sources.parquet import ParquetTables
from shelfrank.sources.ranker_files import write_dataset
from shelfrank.storage.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    scratch_path,
)


def audit_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against its table schema and count errors before loading."""
    return loads.audit(ParquetTables(spark, data_dir).deliveries)


def load_search_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered search files into a typed table, quarantining malformed lines."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "searches")
    return loads.load_tables(tables.deliveries, [SEARCHES], target_dir)[SEARCHES]


def load_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered click, view and purchase files into typed logs, skipping redelivered files."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "events")
    event_types = {CLICKS: "click", VIEWS: "view", PURCHASES: "purchase"}
    logs = loads.load_tables(
        tables.deliveries, list(event_types), target_dir, skip_resent=True
    )
    tagged_logs = [
        logs[table].withColumn("kind", F.lit(event_type))
        for table, event_type in event_types.items()
    ]
    return union_all(tagged_logs).select(
        *("file_id", "line_no", "kind"),
        *("query_id", "session_id", "user_id", "item_id"),
        *("timeframe", "event_date", "order_number"),
    )


def merge_corrected_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected searches into the stored impressions, replacing entire lists."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "lists")
    merged = merges.merge_impressions(tables.searches, tables.deliveries, target_dir)
    return merged.select("query_id", "position", "item_id", "session_id", "file_id")


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered product files into the catalogue, keeping the latest record per item."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "catalog")
    merged = merges.merge_products(tables.products, tables.deliveries, target_dir)
    return merges.with_merge_outcome(merged, tables.products)


def merge_product_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered category assignments into the stored table without creating duplicates."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "categories")
    return merges.merge_categories(tables.categories, tables.deliveries, target_dir)


def upsert_query_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered quality scores and recompute the mean for each affected search string."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "quality")
    merged = merges.merge_quality(tables.quality, tables.deliveries, target_dir)
    return merges.compute_search_string_quality_changes(
        tables.searches, tables.quality, merged
    )


def refresh_dataset_from_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply delivered files for all tables to the stored log and re-export its features."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "refresh")
    log = refresh_log(tables.log, tables.deliveries, f"{target_dir}/log")
    matrix = materialize_with_shuffle_cleanup(build_features(log))
    write_dataset(matrix, target_dir, compress=not output_dir, is_stored=True)
    return matrix.drop("is_test")


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes across deliveries. The price features assume prices never change."""
    tables = ParquetTables(spark, data_dir)
    return merges.detect_price_changes(tables.products, tables.deliveries)


def catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price and name history, with effective date ranges."""
    tables = ParquetTables(spark, data_dir)
    lines = parse_lines(tables.deliveries, [PRODUCTS])
    lines = materialize(lines.select(*PRODUCTS.columns, *LINE_ORDER, "fault"))
    return catalog_history.build_product_versions(tables.products, valid_lines(lines))


def product_features_as_of(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build point-in-time name and price features for stored and delivered searches."""
    return catalog_history.build_point_in_time_product_features(
        *_load_as_of_inputs(spark, data_dir, output_dir)
    )


def catalog_drift_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the items in each day's searches whose features a catalogue refresh would change."""
    return catalog_history.compute_catalog_drift(
        *_load_as_of_inputs(spark, data_dir, output_dir)
    )


def daily_impression_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = (),
) -> DataFrame:
    """Store labelled impressions in daily partitions, rebuild the latest, and return daily counts.

    The latest partition is the most likely to have received new rows during the build.
    If `days` is given, only those partitions are rebuilt and the rest are left untouched.
    """
    tables = ParquetTables(spark, data_dir)
    store = DailyImpressionStore(spark, output_dir or scratch_path(spark, "daily"))
    if not days:
        store.build(tables.searches, tables.clicks, tables.views, tables.purchases)
        days = [day for day in store.days() if day != UNDATED][-1:]
    if days:
        store.rebuild(
            days, tables.searches, tables.clicks, tables.views, tables.purchases
        )
    return store.summary()


def incremental_item_rank_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored item rank statistics by month and return each month's state."""
    state = ItemRankState(spark, output_dir or scratch_path(spark, "ranks"))
    state.apply_months(ParquetTables(spark, data_dir).searches)
    return state.history()


def _load_as_of_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> list[DataFrame]:
    """Return the fully corrected searches (stored in `output_dir`) and the catalogue versions."""
    tables = ParquetTables(spark, data_dir)
    target_dir = output_dir or scratch_path(spark, "searches")
    return run_concurrently(
        spark,
        lambda: merges.merge_searches(tables.searches, tables.deliveries, target_dir),
        lambda: materialize(catalog_versions(spark, data_dir)),
    )
