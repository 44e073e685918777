"""Nearest neighbours by group co-occurrence, such as items viewed in the same sessions.

Node pairs are enumerated only within small groups. A large group, such as a bot session, would
produce too many pairs, so three exact optimizations are applied:

1. Nodes in exactly the same large groups form an equivalence class (`kind`), and only classes are
   paired.
2. A class's largest group is excluded from pair generation. Classes that share two groups are still
   paired, and one lookup then checks whether they also share the excluded group.
3. Within a class, only the nodes with the fewest groups can be nearest neighbours through large
   groups alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import or_zero
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.storage.scratch import materialize

_MIN_SHARED_GROUPS = 2
_PAIR = ["node", "other"]
_KINDS = ["kind", "other_kind"]
_NEIGHBOUR_COLUMNS = ["other", "other_size", "other_kind"]


def nearest_by_groups(
    memberships: DataFrame, k: int, max_small_group_size: int = 128
) -> DataFrame:
    """Return each node's top `k` neighbours by Jaccard similarity of their groups.

    Takes (`node`, `group`) rows, ignoring nulls and duplicates, and returns `node`, `rank`,
    `other`, `shared` (the number of common groups) and `jaccard`. Neighbours must share at least
    two groups, and ties are broken by ascending `other`. `max_small_group_size` affects performance
    only, not the result.
    """
    deduplicated = materialize(memberships.select("node", "group").dropna().distinct())
    group_sizes = deduplicated.groupBy("group").agg(F.count("*").alias("members"))
    members = materialize(lookup_join(deduplicated, group_sizes, ["group"]))
    is_large = F.col("members") > max_small_group_size
    fingerprints = (
        F.bit_xor(F.when(is_large, F.xxhash64("group", F.lit(seed)))) for seed in (1, 2)
    )
    class_id = F.array(*map(or_zero, fingerprints)).alias("kind")
    nodes = materialize(
        members.groupBy("node").agg(F.count("*").alias("size"), class_id)
    )

    pairs = _pair_counts(members.filter(~is_large), max_small_group_size)
    pairs = materialize(
        lookup_join(
            lookup_join(pairs, nodes, ["node"]),
            nodes.toDF(*_NEIGHBOUR_COLUMNS),
            ["other"],
        )
    )
    class_groups = lookup_join(members.filter(is_large), nodes, ["node"]).select(
        "kind", "group", "members"
    )
    overlaps = materialize(
        _count_large_group_overlaps(
            materialize(class_groups.distinct()), pairs, max_small_group_size
        )
    )

    pairs = lookup_join(pairs, overlaps.withColumnRenamed("shared", "more"), _KINDS)
    pairs = pairs.withColumn("shared", F.col("shared") + or_zero("more"))
    candidates = (
        union_all([pairs, _nearest_by_large_groups(nodes, overlaps, k + 1)])
        .filter(f"node != other AND shared >= {_MIN_SHARED_GROUPS}")
        .groupBy(*_PAIR, "size", "other_size")
        .agg(F.max("shared").alias("shared"))
    )
    return _top_k_by_jaccard(candidates, ["node"], k).select(
        "node", "rank", "other", "shared", "jaccard"
    )


def _pair_counts(members: DataFrame, chunk_size: int) -> DataFrame:
    """Count the groups `shared` by each (`node`, `other`) pair, including self-pairs.

    Groups are split into chunks, and the chunk pairs are repartitioned across all tasks.
    """
    chunk = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / chunk_size)).alias(
        "chunk"
    )
    chunks = (
        members.filter("members > 1")
        .groupBy("group", chunk)
        .agg(F.collect_list("node"))
    )
    left, right = (chunks.toDF("group", f"{side}_chunk", side) for side in _PAIR)
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.join(right, "group").repartition(
        num_partitions, "group", "node_chunk", "other_chunk"
    )
    for side in _PAIR:
        pairs = pairs.withColumn(side, F.explode(side))
    return pairs.groupBy(*_PAIR).agg(F.count("*").alias("shared"))


def _count_large_group_overlaps(
    class_groups: DataFrame, required_pairs: DataFrame, chunk_size: int
) -> DataFrame:
    """Count `shared` large groups for class pairs that are in `required_pairs` or share several."""
    largest = class_groups.groupBy("kind").agg(
        F.max(F.struct("members", "group")).alias("last")
    )
    smaller_groups = lookup_join(class_groups, largest, ["kind"]).filter(
        "group != last.group"
    )
    partial_counts = _pair_counts(
        smaller_groups.withColumnRenamed("kind", "node"), chunk_size
    )
    pairs = union_all(
        [partial_counts.toDF(*_KINDS, "shared"), required_pairs.select(*_KINDS)]
    )
    pairs = pairs.groupBy(*_KINDS).agg(or_zero(F.max("shared")).alias("shared"))
    pairs = lookup_join(pairs, largest, ["kind"], "inner")
    pairs = lookup_join(
        pairs, largest.toDF("other_kind", "other_last"), ["other_kind"], "inner"
    )

    # Only the smaller of the two largest groups can be shared. Check if the other class is in it.
    pairs = pairs.withColumns(
        {
            "group": F.least("last", "other_last")["group"],
            "holder": F.expr("if(last < other_last, other_kind, kind)"),
        }
    )
    pairs = lookup_join(
        pairs, class_groups.withColumnRenamed("kind", "holder"), ["holder", "group"]
    )
    return pairs.selectExpr(*_KINDS, "shared + int(members IS NOT NULL) AS shared")


def _nearest_by_large_groups(
    nodes: DataFrame, overlaps: DataFrame, k: int
) -> DataFrame:
    """Return each node's top `k` neighbours from large-group overlaps only, allowing self-pairs."""
    size_window = Window.partitionBy("kind").orderBy("size", "node")
    smallest_nodes = nodes.withColumn("nth", F.row_number().over(size_window)).filter(
        F.col("nth") <= k
    )
    candidates = overlaps.filter(F.col("shared") >= _MIN_SHARED_GROUPS)
    candidates = lookup_join(
        candidates,
        smallest_nodes.drop("nth").toDF(*_NEIGHBOUR_COLUMNS),
        ["other_kind"],
        "inner",
    )
    # Candidates with the same overlap rank in the same order regardless of the node's size.
    candidates = _top_k_by_jaccard(
        candidates.withColumn("size", F.col("shared")), ["kind", "shared"], k
    )
    class_size_keys = nodes.select("kind", "size").distinct()
    top_candidates = _top_k_by_jaccard(
        lookup_join(candidates.drop("size"), class_size_keys, ["kind"], "inner"),
        ["kind", "size"],
        k,
    )
    return lookup_join(nodes, top_candidates, ["kind", "size"], "inner")


def _top_k_by_jaccard(pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    scored = pairs.withColumn(
        "jaccard", F.expr("shared / (size + other_size - shared)")
    )
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("jaccard"), "other")
    return scored.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
