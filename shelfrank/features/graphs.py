"""Features from the click graph (search strings to items) and the item transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features.attribution import QUERY_ITEM_KEYS, filter_to_shown_items
from shelfrank.features.terms import TERM_ITEM_KEYS
from shelfrank.functions.numbers import or_zero
from shelfrank.operators.graphs import connected_components, pagerank
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.operators.ordered import with_previous
from shelfrank.storage.scratch import materialize


def cluster_search_strings(
    searches: DataFrame, clicks: DataFrame, min_searches: int = 2
) -> DataFrame:
    """Cluster search strings by connected component of the click graph.

    A string and an item share an edge if the item was clicked in at least `min_searches` searches
    for the string. Each string with an edge gets its cluster's smallest item id as `group_id`,
    along with the cluster size.
    """
    click_edges = materialize(
        filter_to_shown_items(clicks.select(*QUERY_ITEM_KEYS).distinct(), searches)
        .groupBy(*TERM_ITEM_KEYS)
        .count()
        .filter(F.col("count") >= min_searches)
    )
    # Represent each string by its smallest item id to get a smaller, item-only graph.
    representatives = click_edges.groupBy("search_tokens").agg(
        F.min("item_id").alias("node")
    )
    mapped_edges = lookup_join(click_edges, representatives, ["search_tokens"])
    item_edges = mapped_edges.selectExpr("node AS source", "item_id AS target")
    item_components = materialize(connected_components(item_edges))
    string_components = lookup_join(representatives, item_components, ["node"])

    members = union_all([item_components, string_components.drop("node")])
    clusters = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("search_tokens").alias("group_strings"),
        F.count("node").alias("group_items"),
    )
    return lookup_join(string_components, clusters, ["component"]).drop(
        "node", "component"
    )


def count_item_transitions(views: DataFrame) -> DataFrame:
    """Count within-session view transitions from item `source` to item `target` as `weight`."""
    session_views = views.filter("session_id IS NOT NULL").select(
        "session_id", "timeframe", "item_id"
    )
    return (
        with_previous(
            session_views.distinct(),
            keys=["session_id"],
            order=["timeframe", "item_id"],
        )
        .selectExpr("previous.item_id AS source", "item_id AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_item_pagerank(views: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each viewed item's `moves_in`, `moves_out` and PageRank `score` from transitions."""
    transitions = materialize(count_item_transitions(views))
    node_weights = union_all(
        [
            transitions.selectExpr("target AS node", "weight AS moves_in"),
            transitions.selectExpr("source AS node", "weight AS moves_out"),
            views.selectExpr("item_id AS node"),
        ]
    )
    degree_exprs = [
        or_zero(F.sum(column)).alias(column) for column in ("moves_in", "moves_out")
    ]
    nodes = materialize(node_weights.groupBy("node").agg(*degree_exprs))
    return pagerank(nodes, transitions, iterations).withColumnRenamed("node", "item_id")
