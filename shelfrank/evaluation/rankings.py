"""Rerank the items shown in each search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.evaluation.metrics import mean_ndcg, ndcg_by_search
from shelfrank.features.attribution import (
    QUERY_ITEM_KEYS,
    build_impressions_with_clicks,
)
from shelfrank.features.impressions import (
    repartition_by_source_size,
    explode_distinct_results,
)
from shelfrank.features.items import EVENT_COUNTS
from shelfrank.features.products import prepare_catalog, with_name_similarity
from shelfrank.functions.results import parse_result_ids
from shelfrank.operators.joins import lookup_join


def rank_by_popularity(searches: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Rank each search's distinct items into `ranked_items` by purchases, clicks, then views."""
    impressions = lookup_join(
        explode_distinct_results(searches), item_counts, ["item_id"]
    ).fillna(0, EVENT_COUNTS)
    sort_key = F.expr(
        "struct(-n_purchases, -n_clicks, -n_views, appearance, string(item_id) AS id)"
    )
    return impressions.groupBy("query_id").agg(
        F.array_join(F.sort_array(F.collect_list(sort_key))["id"], ",").alias(
            "ranked_items"
        ),
        F.count("*").cast("int").alias("n_items"),
    )


def rank_by_score(scores: DataFrame) -> DataFrame:
    """Keep the highest `score` per search and item and add `new_rank`, breaking ties by item id."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    max_scores = (
        scores.repartition("query_id")
        .groupBy(*QUERY_ITEM_KEYS)
        .agg(F.max("score").alias("score"))
    )
    return max_scores.withColumn("new_rank", F.row_number().over(rank_window))


def build_baseline_rankings(
    searches: DataFrame, item_counts: DataFrame
) -> dict[str, DataFrame]:
    """Build the 'views' and 'popularity' baselines: a 1-based `new_rank` per search and item."""
    impressions = lookup_join(
        explode_distinct_results(searches), item_counts, ["item_id"]
    ).fillna(0, EVENT_COUNTS)
    by_popularity = rank_by_popularity(searches, item_counts).select(
        "query_id",
        F.posexplode(parse_result_ids("ranked_items")).alias("place", "item_id"),
    )
    return {
        "views": rank_by_score(impressions.withColumnRenamed("n_views", "score")),
        "popularity": by_popularity.withColumn("new_rank", F.col("place") + 1),
    }


def compare_single_features(
    searches: DataFrame, clicks: DataFrame, item_counts: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare the mean click NDCG of the logged ranking and four single-feature rankings."""
    item_features = prepare_catalog(products).join(
        item_counts.drop("n_clicks"), "item_id", "full"
    )
    clicked_searches = searches.join(
        clicks.select("query_id").distinct(), "query_id", "left_semi"
    )
    impressions = build_impressions_with_clicks(clicked_searches, clicks)
    features = with_name_similarity(
        lookup_join(impressions, item_features.hint("shuffle_hash"), ["item_id"])
    )
    # Keep partitions small: each task holds one copy of its rows per sort order.
    features = repartition_by_source_size(features, searches, "query_id")
    sort_orders = {
        "shown": F.asc("position"),
        "views": F.desc("n_views"),
        "purchases": F.desc("n_purchases"),
        "price": F.asc_nulls_last("price_log2"),
        "jaccard": F.desc_nulls_last("jaccard"),
    }
    search_ndcg = ndcg_by_search(
        features.fillna(0, EVENT_COUNTS), "clicked", sort_orders
    )
    return mean_ndcg(search_ndcg, "feature")
