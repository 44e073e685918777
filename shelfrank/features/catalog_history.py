"""Catalog history (SCD Type 2) and point-in-time product features as of each search's date.

The 30 base features join every search to one catalog snapshot, so a refresh applies today's prices
and names to last month's searches. Here, a catalog update takes effect the day after delivery:
searches have no time of day, and later changes must not leak into them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.features.impressions import explode_distinct_results
from shelfrank.features.products import prepare_catalog, with_name_similarity
from shelfrank.functions.numbers import nan_to_null
from shelfrank.functions.periods import format_day
from shelfrank.functions.results import relative_price
from shelfrank.functions.tokens import token_count
from shelfrank.operators.joins import lookup_join, as_of_join, union_all
from shelfrank.sources.deliveries import LINE_ORDER


def build_product_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per item and period in which `price_log2` and `name_tokens` are unchanged.

    `updates` holds delivered catalog rows with their `LINE_ORDER` columns; the latest per item and
    day is used. A version is valid from `valid_from` (inclusive) to `valid_until` (exclusive).
    `valid_from` is null for rows from `products`, and `valid_until` is null for an item's latest
    version. Unknown prices are null. Updates are first deduplicated per item and day, so the number
    of days bounds each item's window partition.
    """
    attributes = F.struct(nan_to_null("price_log2").alias("price_log2"), "name_tokens")
    valid_from = F.date_add(F.to_date("delivered_at"), 1).alias("valid_from")
    latest_update = F.max_by(attributes, F.struct(*LINE_ORDER)).alias("product")
    history = union_all(
        [
            products.select("item_id", attributes.alias("product")),
            updates.groupBy("item_id", valid_from).agg(latest_update),
        ]
    )
    item_window = Window.partitionBy("item_id").orderBy("valid_from")
    has_changed = ~F.col("product").eqNullSafe(F.lag("product").over(item_window))
    valid_until = F.lead("valid_from").over(item_window).alias("valid_until")
    changes = history.withColumn("changed", has_changed).filter("changed")
    return changes.select("item_id", "valid_from", valid_until, "product.*")


def join_products_as_of_search(searches: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each keyword search's distinct items to the product version valid on the search date.

    Undated searches use the initial catalog, before any updates. Items not yet in the catalog
    have `listed` set to false and null product columns.
    """
    impressions = explode_distinct_results(searches)
    listed_versions = versions.withColumn("listed", F.lit(True))
    joined = as_of_join(
        impressions, listed_versions, ["item_id"], "event_date", "valid_from"
    )
    return joined.fillna({"listed": False})


def build_point_in_time_product_features(
    searches: DataFrame, versions: DataFrame
) -> DataFrame:
    """Build unscaled name and price features from `join_products_as_of_search`."""
    return with_name_similarity(join_products_as_of_search(searches, versions)).select(
        *("query_id", "item_id", "listed", "valid_from", "price_log2", "jaccard"),
        token_count("name_tokens").alias("product_name_size"),
        _relative_price_in_list("price_log2").alias("relative_price"),
    )


def compute_catalog_drift(searches: DataFrame, versions: DataFrame) -> DataFrame:
    """Count, per search date, how many `shown_items` differ from the latest catalog.

    Items are either `listed_later` or, if already listed, may since have been `repriced` or
    `renamed`. One price change can also shift the relative prices of a whole result list: `shifted`
    counts the items whose relative price differs, and `mean_shift` is the mean absolute change
    where both values are known. `versions` is read twice, so pass a materialized table.
    """
    latest_catalog = prepare_catalog(versions.filter("valid_until IS NULL")).selectExpr(
        "item_id", "struct(price_log2, name_tokens) AS latest"
    )
    comparison = lookup_join(
        join_products_as_of_search(searches, versions), latest_catalog, ["item_id"]
    ).select(
        format_day().alias("event_day"),
        F.expr("NOT listed AND latest IS NOT NULL AS listed_later"),
        F.expr("listed AND price_log2 IS DISTINCT FROM latest.price_log2 AS repriced"),
        F.expr("listed AND name_tokens IS DISTINCT FROM latest.name_tokens AS renamed"),
        *("query_id", "price_log2", F.col("latest.price_log2").alias("latest_price")),
    )
    relative_prices = {
        "as_shown": _relative_price_in_list("price_log2"),
        "as_latest": _relative_price_in_list("latest_price"),
    }
    return (
        comparison.withColumns(relative_prices)
        .groupBy("event_day")
        .agg(
            F.count("*").alias("shown_items"),
            *(
                F.count_if(flag).alias(flag)
                for flag in ("listed_later", "repriced", "renamed")
            ),
            F.expr("count_if(as_shown IS DISTINCT FROM as_latest) AS shifted"),
            F.expr("avg(abs(as_shown - as_latest)) AS mean_shift"),
        )
    )


def _relative_price_in_list(price_col: str) -> Column:
    return relative_price(
        price_col, F.max(price_col).over(Window.partitionBy("query_id"))
    )
