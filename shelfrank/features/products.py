"""Product features: name similarity to the search string and price relative to the result list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.features.categories import (
    count_category_assignments,
    category_share_of_list,
    with_largest_category_share,
)
from shelfrank.features.impressions import (
    repartition_by_source_size,
    explode_distinct_results,
    explode_results,
)
from shelfrank.functions.numbers import nan_to_null, sorted_median
from shelfrank.functions.results import rank_score, relative_price
from shelfrank.functions.tokens import token_count, token_jaccard
from shelfrank.operators.blocks import (
    BLOCK,
    join_in_blocks,
    lookup_in_blocks,
    to_each_block,
)
from shelfrank.operators.expand import unpack_rows
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.scaling import minmax_scale
from shelfrank.storage.scratch import materialize

CATALOG_FEATURES = ("price_log2", "product_name_size")
LIST_PRICE_FEATURES = (
    "price_max",
    "price_min",
    "price_median",
    "price_mean",
    "price_range",
)


def prepare_catalog(products: DataFrame) -> DataFrame:
    """Convert NaN prices to null and add `product_name_size`, the name length in tokens."""
    return products.select(
        "item_id",
        nan_to_null("price_log2").alias("price_log2"),
        "name_tokens",
        token_count("name_tokens").alias("product_name_size"),
    )


def with_name_similarity(df: DataFrame) -> DataFrame:
    """Add `jaccard`, the similarity of `search_tokens` and `name_tokens`."""
    return df.withColumn("jaccard", token_jaccard("search_tokens", "name_tokens"))


def with_product_features(impressions: DataFrame, products: DataFrame) -> DataFrame:
    """Add the catalogue features and `jaccard` to impressions. Unknown products get nulls."""
    # Use a shuffled hash join with the catalogue as build side to avoid sorting the larger input.
    return with_name_similarity(
        lookup_join(
            impressions, prepare_catalog(products).hint("shuffle_hash"), ["item_id"]
        )
    )


def get_shown_products(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Return the catalogue features and `jaccard` per keyword search and distinct item."""
    search_items = with_product_features(explode_distinct_results(searches), products)
    return search_items.select("query_id", "item_id", "jaccard", *CATALOG_FEATURES)


def aggregate_list_prices(
    search_items: DataFrame,
    *extra_aggregates: Column,
    by: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Compute price statistics and `extra_aggregates` per list from `get_shown_products` output."""
    # `collect_list` is safe here: each group is one result list, which already fit in an input row.
    result_lists = search_items.groupBy(*by).agg(
        F.count("*").alias("distinct_items"),
        F.count("price_log2").alias("priced_items"),
        F.max("price_log2").alias("price_max"),
        F.min("price_log2").alias("price_min"),
        F.sort_array(F.collect_list("price_log2")).alias("price_median"),
        F.avg("price_log2").alias("price_mean"),
        *extra_aggregates,
    )
    return result_lists.withColumns(
        {
            "price_median": sorted_median("price_median"),
            "price_range": F.expr("price_max - price_min"),
        }
    )


def build_list_context(
    searches: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each result list's `rank_size`, `LIST_PRICE_FEATURES` and two maps keyed by item.

    The maps are `category_shares` and `matches`, which holds `jaccard` and the `CATALOG_FEATURES`.
    """
    item_columns = ["jaccard", *CATALOG_FEATURES]
    impressions = with_product_features(explode_results(searches), products)
    impressions = with_largest_category_share(
        impressions.select("query_id", "item_id", *item_columns, "rank_size"),
        categories,
    )
    return _aggregate_lists(impressions, ["query_id"], matches=F.struct(*item_columns))


def build_block_list_context(
    result_lists: DataFrame,
    num_blocks: int,
    item_blocks: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Compute the `build_list_context` columns, except `matches`, for block-partitioned lists.

    `item_id` is an array in `result_lists`, and `item_blocks` is the `blocks_by_key` output for
    those items. `category_shares` is returned as an array sorted by item id; use
    `with_category_share_map` to convert it back to a map.
    """
    search_keys = [BLOCK, "query_id"]
    prices = prepare_catalog(products).select("item_id", "price_log2")
    item_attributes = item_blocks.select("item_id", BLOCK).join(
        prices, "item_id", "left"
    )
    item_attributes = to_each_block(
        item_attributes.join(count_category_assignments(categories), "item_id", "left")
    )
    result_lists = lookup_in_blocks(
        result_lists.select(*search_keys, "item_id", "rank_size"), num_blocks
    )
    shares = (
        join_in_blocks(
            unpack_rows(result_lists, ["item_id"]),
            num_blocks,
            (item_attributes, ["item_id"]),
        )
        .withColumn("category_share", category_share_of_list(search_keys))
        .groupBy(*result_lists.columns, "price_log2")
        .agg(F.max("category_share").alias("category_share"))
    )
    sorted_entries = F.sort_array(F.map_entries("category_shares"))
    return _aggregate_lists(shares, search_keys).withColumn(
        "category_shares", sorted_entries["value"]
    )


def with_category_share_map(result_lists: DataFrame) -> DataFrame:
    """Convert `category_shares` to a map keyed by item, after joining `build_block_list_context`."""
    item_ids = F.sort_array(F.array_distinct("item_id"))
    return result_lists.withColumn(
        "category_shares", F.map_from_arrays(item_ids, "category_shares")
    )


def _aggregate_lists(
    search_items: DataFrame, search_keys: Sequence[str], **extra_values: Column
) -> DataFrame:
    """Aggregate distinct items into one row per search, with an item-keyed map per extra value."""
    map_values = {"category_shares": F.col("category_share"), **extra_values}
    map_aggregates = (
        F.map_from_entries(F.collect_list(F.struct("item_id", value))).alias(name)
        for name, value in map_values.items()
    )
    result_lists = aggregate_list_prices(
        search_items,
        *map_aggregates,
        F.max("rank_size").alias("rank_size"),
        by=search_keys,
    )
    return result_lists.selectExpr(
        *search_keys,
        "rank_size",
        *LIST_PRICE_FEATURES,
        *map_values,
        "rank_size AS last_position",
    )


def with_list_context(
    impressions: DataFrame, list_context: DataFrame, searches: DataFrame
) -> DataFrame:
    """Join the impressions of `searches` to a table that includes the `build_list_context` columns.

    Also derives each impression's `rank_score`, `category_share` and `matches` fields.
    """
    joined = repartition_by_source_size(impressions, searches, "query_id").join(
        list_context, "query_id", "left"
    )
    joined = joined.withColumn("matches", F.try_element_at("matches", F.col("item_id")))
    return (
        with_rank_score_and_category_share(joined)
        .select("*", "matches.*")
        .drop("matches")
    )


def with_rank_score_and_category_share(impressions: DataFrame) -> DataFrame:
    """Derive each impression's `rank_score` and `category_share` from its list context columns."""
    derived_columns = {
        "rank_score": rank_score("position", "last_position"),
        "category_share": F.try_element_at("category_shares", F.col("item_id")),
    }
    return impressions.withColumns(derived_columns).drop(
        "category_shares", "last_position"
    )


def build_scaled_product_features(
    searches: DataFrame, products: DataFrame
) -> DataFrame:
    """Build scaled name, price and list-level features per keyword search and distinct item.

    The aggregation that computes a list's price statistics also collects its items into an array,
    so only one row per list is materialized. Exploding the array attaches the statistics to each
    item without a join.
    """
    items = F.collect_list(F.struct("item_id", "jaccard", *CATALOG_FEATURES)).alias(
        "items"
    )
    result_lists = aggregate_list_prices(
        repartition_by_source_size(
            get_shown_products(searches, products), searches, "query_id"
        ),
        items,
    )
    result_lists = materialize(
        result_lists.select("query_id", *LIST_PRICE_FEATURES, "items")
    )
    search_items = result_lists.select("*", F.inline("items")).select(
        *("query_id", "item_id", "price_log2", "jaccard", *LIST_PRICE_FEATURES),
        relative_price("price_log2", "price_max").alias("relative_price"),
        "product_name_size",
    )
    return minmax_scale(search_items, [*CATALOG_FEATURES, *LIST_PRICE_FEATURES])


def build_scoring_features(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Build impression features that need no history: rank, name similarity and relative price."""
    query_window = Window.partitionBy("query_id")
    last_position, highest_price = (
        F.max(column).over(query_window) for column in ("position", "price_log2")
    )
    impressions = with_product_features(explode_results(searches), products)
    return repartition_by_source_size(impressions, searches, "query_id").select(
        "query_id",
        "position",
        "item_id",
        rank_score("position", last_position).alias("rank_score"),
        "jaccard",
        relative_price("price_log2", highest_price).alias("relative_price"),
    )
