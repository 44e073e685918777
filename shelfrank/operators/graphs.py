"""Graph algorithms on edge tables. Each iteration is materialized and the previous one released."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import or_zero
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given undirected edges (`source`, `target`).

    A component is identified by one of its nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into a nearby
    one with a low hash. This removes a constant fraction of the nodes regardless of topology, so
    even a long chain takes only O(log n) iterations, each on fewer edges.
    """
    mappings = []
    remaining = materialize(edges.select("source", "target"))
    while not mappings or not remaining.isEmpty():
        mappings.append(
            materialize(_find_representatives(remaining, seed=len(mappings)))
        )
        previous = remaining
        remaining = materialize(_contract_edges(remaining, mappings[-1]))
        release(previous)

    components = mappings.pop()
    for mapping in reversed(mappings):
        roots = components.selectExpr("node AS leader", "leader AS final")
        components = lookup_join(mapping, roots, ["leader"]).selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    return components.withColumnRenamed("leader", "component")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank `score` to `nodes`, given edges (`source`, `target`, `weight`).

    `nodes` has one row per `node`. Scores of dangling nodes are redistributed uniformly, and all
    scores sum to 1.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = materialize(
        lookup_join(edges, out_weights, ["source"]).selectExpr(
            "source AS node", "target", "weight / total AS share"
        )
    )

    def with_score(df: DataFrame, contributions: DataFrame | None) -> DataFrame:
        if contributions is None:
            return df.withColumn("score", F.lit(1 / node_count))
        # Distribute the teleport and dangling-node mass uniformly.
        base_score = contributions.agg(
            (1 - or_zero(F.sum("received"))) / node_count
        ).scalar()
        score = base_score + or_zero("received")
        return (
            lookup_join(df, contributions, ["node"])
            .withColumn("score", score)
            .drop("received")
        )

    contributions = None
    for _ in range(iterations):
        by_target = with_score(transitions, contributions).groupBy(
            F.col("target").alias("node")
        )
        damped_sum = damping * F.expr("sum(share * score)")
        previous, contributions = contributions, materialize(
            by_target.agg(damped_sum.alias("received"))
        )
        if previous is not None:
            release(previous)
    return with_score(nodes, contributions)


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (`leader`) for one contraction step.

    The representative is the lowest-hash node in the closed neighbourhood of the node's lowest-hash
    neighbour. Using two hops contracts a star of any size in a single iteration.
    """
    neighbours = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    min_neighbours = neighbours.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS choice")
    )
    neighbourhood_minima = min_neighbours.selectExpr(
        f"if(xxhash64(node, {seed}) < xxhash64(choice, {seed}), node, choice) AS leader",
        "node AS choice",
    )
    return lookup_join(min_neighbours, neighbourhood_minima, ["choice"]).drop("choice")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )
