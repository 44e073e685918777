"""Merge delivered corrections into stored tables.

On its first run in a folder, each job initializes the target from the given table. Every run then
applies the files not yet ingested into that folder. Stored rows keep the lineage of their source
line, so the result doesn't depend on the order in which files are applied.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import nan_to_null
from shelfrank.functions.results import parse_result_ids
from shelfrank.ingest.intake import IngestionLedger
from shelfrank.operators.expand import explode_with_position
from shelfrank.operators.ordered import with_previous
from shelfrank.schema import CATEGORIES, PRODUCTS, QUALITY, SEARCHES, Table
from shelfrank.sources.deliveries import LINE_ORDER, parse_lines, valid_lines
from shelfrank.storage.scratch import materialize
from shelfrank.storage.versioned import KeyedTable

# Lineage for rows from the initial table. Nulls sort before every delivered line.
_NULL_LINEAGE_COLUMNS = (
    "CAST(NULL AS timestamp_ntz) AS delivered_at",
    "bigint(NULL) AS file_id",
    "int(NULL) AS line_no",
)


def merge_products(
    products: DataFrame, deliveries: DataFrame, folder: str
) -> DataFrame:
    """Upsert the latest delivered record for each item and return the merged catalogue."""
    return _merge_latest(products, deliveries, PRODUCTS, "item_id", folder)


def merge_quality(quality: DataFrame, deliveries: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest delivered quality score for each search and return the merged scores."""
    return _merge_latest(quality, deliveries, QUALITY, "query_id", folder)


def merge_searches(
    searches: DataFrame, deliveries: DataFrame, folder: str
) -> DataFrame:
    """Upsert the latest delivered record for each search and return the merged searches."""
    return _merge_latest(searches, deliveries, SEARCHES, "query_id", folder)


def merge_impressions(
    searches: DataFrame, deliveries: DataFrame, folder: str
) -> DataFrame:
    """Upsert the latest delivered result list for each search and return the merged impressions.

    A search's impressions are stored as a single array, so a correction replaces all of them,
    even if its result list is empty.
    """

    def to_impression_lists(df: DataFrame) -> DataFrame:
        item_ids = F.when(F.col("search_tokens").isNotNull(), parse_result_ids())
        return df.select(
            "query_id", "session_id", item_ids.alias("item_ids"), *LINE_ORDER
        )

    merged = _merge_latest(
        searches, deliveries, SEARCHES, "query_id", folder, to_impression_lists
    )
    return explode_with_position(merged, "item_ids", "position", "item_id")


def merge_categories(
    categories: DataFrame, deliveries: DataFrame, folder: str
) -> DataFrame:
    """Merge distinct item-category pairs, setting `added_at` to a new pair's first delivery time."""
    spark = categories.sparkSession
    keys = CATEGORIES.columns
    target = KeyedTable(
        spark, f"{folder}/table", f"{CATEGORIES.ddl}, added_at timestamp_ntz", keys
    )
    target.initialize(
        categories.select(*keys).distinct().withColumn("added_at", F.lit(None))
    )

    def upsert_batch(version: int, lines: DataFrame) -> None:
        incoming = lines.groupBy(*keys).agg(F.min("delivered_at").alias("added_at"))
        existing = target.read(before=version).selectExpr(
            *keys, "struct(added_at) AS stored"
        )
        # Files may be applied out of order, which can move a pair's `added_at` earlier.
        is_earliest = "stored IS NULL OR added_at < stored.added_at"
        target.upsert(
            version, incoming.join(existing, keys, "left").filter(is_earliest)
        )

    IngestionLedger(spark, folder, [CATEGORIES]).load(deliveries, upsert_batch)
    return target.read()


def with_merge_outcome(merged: DataFrame, products: DataFrame) -> DataFrame:
    """Mark each row of a merged catalogue as 'inserted', 'updated' or 'unchanged'."""
    values_expr = "struct(price_log2, name_tokens)"
    before = products.selectExpr("item_id", f"{values_expr} AS before")
    return merged.join(before, "item_id", "left").selectExpr(
        *PRODUCTS.columns,
        f"""CASE WHEN before IS NULL THEN 'inserted'
                 WHEN before = {values_expr} THEN 'unchanged'
                 ELSE 'updated' END AS outcome""",
    )


def compute_search_string_quality_changes(
    searches: DataFrame, quality: DataFrame, merged: DataFrame
) -> DataFrame:
    """Compute mean quality before and after a merge for search strings with a delivered score."""
    old_scores = quality.select("query_id", nan_to_null("qndcg").alias("old"))
    new_scores = merged.select("query_id", nan_to_null("qndcg").alias("new"), "file_id")
    return (
        searches.filter("search_tokens IS NOT NULL")
        .join(new_scores, "query_id")
        .join(old_scores, "query_id", "left")
        .groupBy("search_tokens")
        .agg(
            F.count("file_id").alias("touched_searches"),
            F.avg("old").alias("old_avg_ndcg"),
            F.avg("new").alias("new_avg_ndcg"),
        )
        .filter("touched_searches > 0")
    )


def detect_price_changes(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the delivered lines whose price differs from the item's last known price."""
    columns = ["item_id", "price_log2"]
    lines = materialize(
        parse_lines(deliveries, [PRODUCTS]).select(*columns, *LINE_ORDER, "fault")
    )
    prices = products.selectExpr(*columns, *_NULL_LINEAGE_COLUMNS).unionByName(
        valid_lines(lines)
    )
    prices = prices.filter(nan_to_null("price_log2").isNotNull())
    return (
        with_previous(prices, keys=["item_id"], order=LINE_ORDER, values=["price_log2"])
        .filter("price_log2 != previous.price_log2")
        .selectExpr(
            "file_id",
            "line_no",
            "item_id",
            "delivered_at",
            "previous.price_log2 AS old_price_log2",
            "price_log2 AS new_price_log2",
        )
    )


def _merge_latest(
    initial: DataFrame,
    deliveries: DataFrame,
    table: Table,
    key: str,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the latest row per `key`, keeping the `LINE_ORDER` columns of its source line."""
    spark = initial.sparkSession
    initial_rows = transform(initial.selectExpr(*table.columns, *_NULL_LINEAGE_COLUMNS))
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in initial_rows.dtypes)
    target = KeyedTable(spark, f"{folder}/table", ddl, [key])
    target.initialize(initial_rows)
    line_order = F.struct(*LINE_ORDER)

    def upsert_batch(version: int, lines: DataFrame) -> None:
        latest_line = F.max_by(F.struct(*table.columns, *LINE_ORDER), line_order)
        incoming = lines.groupBy(key).agg(latest_line.alias("line")).select("line.*")
        prior_updates = target.read(before=version).filter("file_id IS NOT NULL")
        updates = incoming.join(
            prior_updates.select(key, line_order.alias("stored")), key, "left"
        ).filter(F.isnull("stored") | (line_order > F.col("stored")))
        target.upsert(version, transform(updates))

    IngestionLedger(spark, folder, [table]).load(deliveries, upsert_batch)
    return target.read()
