"""The labelled feature matrix, with 30 ranking features.

The job is a star join. Narrow labelled impressions are computed once, packed into one row per
result list, and materialized. Features of an item, a search, or a (search string, item) pair are
computed, imputed and scaled in a dimension table at that grain, which also records the blocks that
need each row. Result lists are stored in blocks of adjacent search strings, which tend to show the
same items, and each block receives only the dimension rows it needs. The resulting wide rows are
neither shuffled nor materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features import items, products
from shelfrank.features.attribution import build_labelled_impressions
from shelfrank.features.block_ranks import block_rank_statistics, block_viewed_rank
from shelfrank.features.fan_out import BLOCK_COLUMNS, expand_blocks, matrix_blocks
from shelfrank.features.impressions import estimate_block_count
from shelfrank.features.searches import (
    FILL_FACTOR,
    impute_and_scale_search_features,
    build_search_context,
)
from shelfrank.features.terms import TERM_ITEM_KEYS, compute_scaled_pair_clicks
from shelfrank.functions.results import rank_score, relative_price
from shelfrank.operators.blocks import (
    BLOCK,
    blocks_by_key,
    in_blocks,
    join_in_blocks,
    lookup_in_blocks,
    once_per_block,
    to_each_block,
)
from shelfrank.operators.concurrent import run_concurrently
from shelfrank.operators.expand import pack_rows, unpack_rows
from shelfrank.operators.joins import union_all
from shelfrank.operators.scaling import fill_with_mean, minmax_scale
from shelfrank.schema import FEATURES, SearchLog
from shelfrank.session import small_tasks
from shelfrank.storage.scratch import materialize, shuffles_removed

# Unviewed items are imputed with five times the mean viewed rank to distinguish them from the rest.
UNVIEWED_FILL_FACTOR = 5.0

# In a materialized result list, the search columns are scalars and the other columns are arrays.
_SEARCH_COLUMNS = ("query_id", "session_id", "search_tokens", "is_test", "rank_size")
_LABELLED_COLUMNS = ("item_id", "n_clicks", "viewed", "purchased", "relevance")
_IMPRESSION_COLUMNS = (*_LABELLED_COLUMNS, "position")
_FAN_OUT_COLUMNS = (*_LABELLED_COLUMNS, *BLOCK_COLUMNS, "copies", "category_share")

_VISITED_CONDITION = "(viewed OR purchased)"


def build_features(
    log: SearchLog,
    fan_out: bool = False,
    unviewed_fill_factor: float = UNVIEWED_FILL_FACTOR,
) -> DataFrame:
    """Build one row per impression for keyword searches with a session, with no nulls or NaNs.

    The columns are `query_id`, `position`, `item_id`, `relevance`, the `FEATURES` and `is_test`.
    With `fan_out`, rows are replicated per event and category (see `features.fan_out`), and
    `row_pos` replaces `position`.

    Statistics cover both train and test searches, and `term_item_clicks`, `term_avg_ndcg` and
    `session_avg_ndcg` include the row's own outcome (target leakage). For features available to
    an online ranker at query time, see `features.point_in_time`.
    """
    spark = log.searches.sparkSession
    num_blocks = estimate_block_count(log.searches)
    packed_columns = _FAN_OUT_COLUMNS if fan_out else _IMPRESSION_COLUMNS

    with shuffles_removed(spark), small_tasks(spark, num_blocks):
        packed_lists = _materialize_result_lists(
            log, fan_out, num_blocks, packed_columns
        )
        impressions = unpack_rows(packed_lists, packed_columns)
        if not fan_out:
            impressions = impressions.withColumn(
                "rank_score", rank_score("position", "rank_size")
            )
            impressions = impressions.withColumn(
                "copies", F.expr("int(session_id IS NOT NULL)")
            )
        item_blocks = _build_item_blocks(impressions)
        result_lists, pair_features, item_features, list_features, search_features = (
            run_concurrently(
                spark,
                lambda: (
                    minmax_scale(packed_lists, ["rank_size"])
                    if fan_out
                    else packed_lists.drop("rank_size")
                ),
                lambda: _build_pair_table(packed_lists, impressions),
                lambda: _build_item_table(
                    log, impressions, item_blocks, fan_out, unviewed_fill_factor
                ),
                lambda: _build_list_table(
                    log, packed_lists, item_blocks, fan_out, num_blocks
                ),
                lambda: _build_search_table(log, packed_lists),
            )
        )

    # Keep `is_test` on the result lists so that filters on it are pushed down before the shuffle.
    result_lists = lookup_in_blocks(
        result_lists.filter("session_id IS NOT NULL"),
        num_blocks,
        (list_features, ["query_id"]),
        (search_features, ["query_id"]),
    )
    matrix = join_in_blocks(
        unpack_rows(
            result_lists if fan_out else products.with_category_share_map(result_lists),
            packed_columns,
        ),
        num_blocks,
        (pair_features, TERM_ITEM_KEYS),
        (to_each_block(item_features), ["item_id"]),
    )
    matrix = products.with_name_similarity(
        matrix if fan_out else products.with_rank_score_and_category_share(matrix)
    )
    matrix = matrix.withColumn(
        "relative_price", relative_price("price", "highest_price")
    )
    if fan_out:
        matrix = expand_blocks(matrix, "copies")
    return matrix.selectExpr(
        "query_id",
        "row_pos" if fan_out else "position",
        "item_id",
        "relevance",
        *(f"nanvl(coalesce({feature}, 0), 0) AS {feature}" for feature in FEATURES),
        "is_test",
    )


def _materialize_result_lists(
    log: SearchLog, fan_out: bool, num_blocks: int, packed_columns: Sequence[str]
) -> DataFrame:
    """Materialize one row per search with results, packing its impressions or fan-out blocks."""
    impressions = build_labelled_impressions(
        log.searches, log.clicks, log.views, log.purchases
    )
    if fan_out:
        # Join the search string afterwards to avoid shuffling it per item in the category join.
        search_strings = log.searches.select("query_id", "search_tokens", "is_test")
        impressions = matrix_blocks(
            impressions.drop("search_tokens", "is_test"), log.categories
        )
        impressions = impressions.join(search_strings.hint("shuffle_hash"), "query_id")
    result_lists = pack_rows(
        impressions.select(*_SEARCH_COLUMNS, *packed_columns), packed_columns
    )
    return materialize(
        in_blocks(result_lists, num_blocks, "search_tokens", "query_id"), compact=True
    )


def _build_item_blocks(impressions: DataFrame) -> DataFrame:
    """Compute each item's blocks, `output_rows` and `ignored` flag.

    `ignored` is true if any of the item's impressions was neither viewed nor purchased.
    """
    aggregates = F.expr("sum(copies) AS output_rows"), F.expr(
        f"bool_or(NOT {_VISITED_CONDITION}) AS ignored"
    )
    return materialize(
        blocks_by_key(impressions, ["item_id"], *aggregates), compact=True
    )


def _build_pair_table(result_lists: DataFrame, impressions: DataFrame) -> DataFrame:
    """Replicate each row of `compute_scaled_pair_clicks` to every block that contains the pair.

    A search string that spans several blocks is always the first string of one of them. Pairs for
    all other strings are needed only in the block where they were clicked, so their unclicked
    impressions can skip the shuffle.
    """
    boundary_strings = result_lists.groupBy(BLOCK).agg(
        F.min("search_tokens").alias("search_tokens")
    )
    boundary_impressions = impressions.join(
        F.broadcast(boundary_strings), "search_tokens", "left_semi"
    )
    probe_rows = impressions.filter("n_clicks > 0").unionByName(boundary_impressions)
    return materialize(
        once_per_block(
            compute_scaled_pair_clicks(impressions), probe_rows, TERM_ITEM_KEYS
        ),
        compact=True,
    )


def _build_item_table(
    log: SearchLog,
    impressions: DataFrame,
    item_blocks: DataFrame,
    fan_out: bool,
    unviewed_fill_factor: float,
) -> DataFrame:
    """Build one row per shown item: its blocks, final features, raw `price` and `name_tokens`."""
    if fan_out:
        rank_stats = block_rank_statistics(impressions)
        viewed_ranks = block_viewed_rank(impressions)
    else:
        rank_stats = items.compute_rank_statistics(
            items.build_rank_histogram(impressions)
        )
        viewed_ranks = items.compute_viewed_rank(impressions.filter("viewed"))
    # Impressions with no view or purchase count as a single user, so one row per item is enough.
    unvisited = item_blocks.filter("ignored")
    unvisited = unvisited.selectExpr("item_id", "false AS viewed", "false AS purchased")
    attributed = union_all([impressions.filter(_VISITED_CONDITION), unvisited])
    item_features = items.build_audience_features(attributed, log.views, log.purchases)
    for feature_table in (
        items.get_full_funnel_items(rank_stats, log.views, log.clicks, log.purchases),
        viewed_ranks.select("item_id", "item_viewed_rank"),
        products.prepare_catalog(log.products),
        item_blocks.drop("ignored"),
    ):
        item_features = item_features.join(feature_table, "item_id", "left")

    scaled = minmax_scale(
        materialize(item_features, compact=True).withColumn(
            "price", F.col("price_log2")
        ),
        [
            *items.POPULARITY_FEATURES,
            *items.AUDIENCE_FEATURES,
            *products.CATALOG_FEATURES,
        ],
    )
    # Weighting each item by its output rows gives the mean over the matrix without scanning it.
    fill_factors = {
        f"item_{statistic}": FILL_FACTOR for statistic in items.RANK_STATISTICS
    }
    fill_factors["item_viewed_rank"] = unviewed_fill_factor
    return fill_with_mean(
        scaled, fill_factors, weights=dict.fromkeys(fill_factors, "output_rows")
    )


def _build_list_table(
    log: SearchLog,
    result_lists: DataFrame,
    item_blocks: DataFrame,
    fan_out: bool,
    num_blocks: int,
) -> DataFrame:
    """Build one row per search with results: its list-level features and raw `highest_price`."""
    context = products.build_block_list_context(
        result_lists, num_blocks, item_blocks, log.products, log.categories
    )
    if fan_out:
        context = context.select(BLOCK, "query_id", *products.LIST_PRICE_FEATURES)
    list_features = materialize(context, compact=True).withColumn(
        "highest_price", F.col("price_max")
    )
    return minmax_scale(
        list_features,
        [*products.LIST_PRICE_FEATURES, *([] if fan_out else ["rank_size"])],
    )


def _build_search_table(log: SearchLog, result_lists: DataFrame) -> DataFrame:
    """Build one row per output search: its block, search string features and session features."""
    context = build_search_context(log.searches, log.quality)
    context = context.join(
        result_lists.select("query_id", BLOCK).distinct(), "query_id", "left"
    )
    return impute_and_scale_search_features(materialize(context, compact=True)).dropna(
        subset=BLOCK
    )
