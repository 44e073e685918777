"""Find near-duplicate embeddings with range searches over robust-pruned graphs.

1. Identical vectors are deduplicated, keeping a count of their copies.
2. Each vector is assigned to its few nearest clusters. Large clusters are split across shards.
3. A graph is built per shard, and each vector's adjacency lists are merged across its shards.
4. Each vector queries the shards of its clusters in the merged graph: a greedy search from the
   shard's medoids, followed by an expansion through the nodes that are in range.
5. Candidates are verified in double precision. Tasks return link counts and a spanning forest,
   never the pairs; a pair is counted only in the first cluster that contains both vectors.
6. Recall is audited on a bounded sample with one brute-force scan, and the search is retried with
   wider settings if it is too low. A table may have no links to audit, so the search also includes
   probes: synthetic vectors just within the threshold of real ones, excluded from the results.

Vectors within half the threshold angle of a centroid form its core. By the triangle inequality
they are all linked, so they are counted instead of searched, and a large group of near-duplicates
takes linear time. A core has its own shards, which all other vectors in the cluster query.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import acos, cos, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import or_zero
from shelfrank.llm import pruned_graph
from shelfrank.llm.support.arrays import GOLDEN_RATIO_64, mix64, offsets
from shelfrank.llm.support.batches import list_array, map_groups
from shelfrank.llm.support.tables import block_count, assign_block, materialize_for_join
from shelfrank.llm.vector_clusters import (
    assign_overlapping_clusters,
    spherical_kmeans,
    normalize_vectors,
)
from shelfrank.operators.graphs import connected_components
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.sources.literal import literal_table
from shelfrank.storage.scratch import materialize

_NUM_MEDOIDS = 8
_MAX_ATTEMPTS = 3
# Angle between a probe and its source vector, as a fraction of the threshold angle.
_PROBE_ANGLE = 0.99


@dataclass(frozen=True)
class GraphSettings:
    """Search settings. `audit_size` caps each audit sample: core, non-core and probe vectors."""

    threshold: float = 0.95
    cluster_size: int = 600
    shard_size: int = 1500
    overlap: int = 3
    fan_out: int = 1024
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    audit_size: int = 2000
    min_recall: float = 0.95

    def cosine_at(self, angle_factor: float) -> float:
        """Return the cosine of `angle_factor` times the threshold angle."""
        return cos(min(angle_factor * acos(self.threshold), pi))


def find_embedding_duplicates(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows into connected components of near-duplicates.

    Two vectors are linked if the search finds the pair and its cosine similarity is at least the
    threshold; there are no false positives. The result has `vec_id` and:

    - `n_links`: the vector's number of direct links;
    - `component_id`: the minimum id in its connected component;
    - `kept`: whether the vector has that minimum id;
    - `recall`: the mean fraction of true links found for the audited vectors, or null if none of
      them has a link. It is the same in all rows;
    - `probe_recall`: the same metric for the probes.

    Raises an error if either recall stays below `min_recall`. Recall is also checked separately for
    non-core vectors, since a large core would mask their missed links.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Each input row is treated as a separate vector
    and produces one output row, even if it is a duplicate or has a null id. A component with only
    null ids has a null `component_id`, and all its rows are kept. Empty input gives an empty
    result, and other columns are ignored.
    """
    # Vectors keep their input type through shuffles and are cast to double only inside tasks.
    digest = F.array(*(F.xxhash64(F.lit(seed), "embedding") for seed in (1, 2)))
    cleaned_df = embeddings.select(
        F.col("vec_id").cast("long"),
        _valid_vector_or_null(F.col("embedding")).alias("embedding"),
    ).withColumn("digest", digest)
    row_digests = materialize(cleaned_df.drop("embedding"))
    distinct_df = materialize(_deduplicate_vectors(cleaned_df, row_digests))
    vectors = distinct_df.select("vec_id", "embedding", "copies")
    probes = _generate_probes(vectors, settings)

    for _ in range(_MAX_ATTEMPTS):
        results = materialize(_search(vectors.unionByName(probes), settings))
        recall, non_core_recall, probe_recall = _estimate_recall(
            vectors, probes, results, settings
        )
        worst_recall = min(
            r for r in (1, recall, non_core_recall, probe_recall) if r is not None
        )
        if worst_recall >= settings.min_recall:
            break
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    else:
        raise RuntimeError(
            f"Recall is only {worst_recall:.3f}; try larger clusters or a wider beam."
        )

    component = F.coalesce("component_id", "vec_id")
    return lookup_join(
        row_digests, _assign_components(distinct_df, results), ["digest"]
    ).select(
        "vec_id",
        or_zero("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
        F.lit(probe_recall).cast("double").alias("probe_recall"),
    )


def _deduplicate_vectors(cleaned_df: DataFrame, row_digests: DataFrame) -> DataFrame:
    """Return the distinct vectors with their `copies`, `least_id` and a unique `vec_id`."""
    id_counts = row_digests.groupBy(F.col("vec_id").alias("least_id")).count()
    duplicate_ids = materialize_for_join(id_counts.filter("count > 1"))
    distinct_df = cleaned_df.filter("embedding IS NOT NULL").groupBy("digest")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("least_id"),
        F.min("embedding").alias("embedding"),
        F.count("*").alias("copies"),
    )
    unique_id = F.expr("if(least_id IS NULL OR count > 1, digest[0], least_id)")
    return (
        lookup_join(distinct_df, duplicate_ids, ["least_id"])
        .withColumn("vec_id", unique_id)
        .drop("count")
    )


def _assign_components(distinct_df: DataFrame, results: DataFrame) -> DataFrame:
    """Return `n_links` and `component_id` for each `digest`."""
    forest = results.filter("vec_id != root").selectExpr(
        "vec_id AS source", "root AS target"
    )
    components = connected_components(forest).toDF("vec_id", "component")
    assigned = materialize(
        distinct_df.drop("embedding")
        .join(_count_links(results), "vec_id", "left")
        .join(components, "vec_id", "left")
        .withColumn("component", F.coalesce("component", "vec_id"))
    )
    min_ids = assigned.groupBy("component").agg(F.min("least_id").alias("component_id"))
    n_links = (or_zero("links") + F.col("copies") - 1).alias("n_links")
    return lookup_join(assigned, min_ids, ["component"]).select(
        "digest", n_links, "component_id"
    )


def _count_links(results: DataFrame) -> DataFrame:
    return results.groupBy("vec_id").agg(F.sum("links").alias("links"))


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _search(vectors: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return rows of `vec_id`, a partial link count (`links`) and a connected vector (`root`).

    `counted` flags the row that holds a vector's links within its core, if it has any.
    """
    clustered = assign_overlapping_clusters(
        vectors,
        settings.cluster_size,
        settings.overlap,
        settings.fan_out,
        settings.cosine_at(2),
    )
    in_core = F.col("cosine") >= settings.cosine_at(0.5) + 1e-9
    clustered = clustered.withColumn(
        "core", F.when(in_core, F.col("clusters")[0])
    ).drop("cosine")
    core_members = clustered.filter("core IS NOT NULL")
    root = F.expr("min(if(copies > 0, vec_id, NULL)) AS root")
    cores = core_members.groupBy("core").agg(F.sum("copies").alias("n"), root)
    core_links = lookup_join(core_members, cores, ["core"]).selectExpr(
        "vec_id", "n - copies AS links", "root"
    )

    def explode_clusters(df: DataFrame) -> DataFrame:
        return df.withColumn("cluster", F.explode("clusters"))

    num_shards = block_count(F.count("*"), settings.shard_size).alias("parts")
    groups = materialize(
        explode_clusters(clustered).groupBy("cluster", "core").agg(num_shards)
    )
    shard_counts = materialize_for_join(groups)

    def assign_shards(df: DataFrame) -> DataFrame:
        members = lookup_join(explode_clusters(df), shard_counts, ["cluster", "core"])
        shard = _shard_key("core", assign_block("vec_id", "parts"))
        return members.withColumn("shard", shard).drop("core", "parts")

    points = assign_shards(clustered).select("shard", "vec_id", "embedding")
    ddl = "vec_id bigint, edges array<bigint>"
    adjacency = map_groups(
        points, ["shard"], partial(_build_shard_graph, settings), ddl
    )
    merged_edges = F.array_sort(F.array_distinct(F.flatten(F.collect_list("edges"))))
    nodes = assign_shards(
        clustered.join(
            adjacency.groupBy("vec_id").agg(merged_edges.alias("edges")), "vec_id"
        )
    )

    shard_pairs = lookup_join(nodes, _plan_shard_pairs(groups), ["shard"], "inner")
    ddl = "vec_id bigint, links bigint, root bigint"
    search_links = map_groups(
        shard_pairs, ["host", "guest"], partial(_search_shard, settings), ddl
    )
    core_links = core_links.withColumn("counted", F.col("links") > 0)
    return search_links.withColumn("counted", F.lit(False)).unionByName(core_links)


def _shard_key(core_col: str, part: Column | str) -> Column:
    return F.xxhash64("cluster", F.col(core_col).isNull(), core_col, part)


def _plan_shard_pairs(groups: DataFrame) -> DataFrame:
    """Pair query shards (`guest`) with index shards (`host`), with one row per `shard` in a pair.

    Within a cluster, every pair of shards appears once, including self-pairs, unless both sides
    belong to the same core.
    """
    hosts = groups.selectExpr("cluster", "core AS host_core", "parts AS host_parts")
    first_host_part = F.expr("if(host_core IS NULL, part, 0)")
    host = _shard_key("host_core", "host_part")
    guest = _shard_key("core", "part")
    return (
        groups.join(hosts, "cluster")
        .filter("core IS NULL OR core < host_core")
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .withColumn(
            "host_part", F.explode(F.sequence(first_host_part, F.col("host_parts") - 1))
        )
        .select(host.alias("host"), guest.alias("guest"))
        .withColumn("shard", F.explode(F.array_distinct(F.array("host", "guest"))))
    )


def _load_shard(shard: pa.Table, settings: GraphSettings) -> tuple:
    """Return the rows in deterministic pseudorandom order, with ids, unit vectors and medoids."""
    shard = shard.take(np.argsort(mix64(shard["vec_id"].to_numpy().view(np.uint64))))
    points = normalize_vectors(shard["embedding"]).astype(np.float32)
    centroids = spherical_kmeans(points, _NUM_MEDOIDS, settings.cosine_at(2))
    medoids = np.unique((points @ centroids.T).argmax(axis=0))
    return shard, shard["vec_id"].to_numpy(), points, medoids


def _build_shard_graph(settings: GraphSettings, shard: pa.Table) -> list:
    _, ids, points, medoids = _load_shard(shard, settings)
    graph_params = (settings.degree, settings.beam, settings.alpha)
    graph = pruned_graph.build_graph(points, medoids, *graph_params)
    return [ids, list_array(ids[graph[graph >= 0]], offsets((graph >= 0).sum(axis=1)))]


def _search_shard(settings: GraphSettings, visit: pa.Table) -> list:
    index_rows = visit.filter(pc.field("shard") == pc.field("host"))
    query_rows = visit.filter(pc.field("shard") == pc.field("guest"))
    if not len(index_rows) or not len(query_rows):
        return [[]] * 3
    index_rows, ids, points, medoids = _load_shard(index_rows, settings)
    is_self_join = len(index_rows) == len(visit) == len(query_rows)
    query_rows = index_rows if is_self_join else query_rows.sort_by("vec_id")

    sources, target_ids = _flatten_lists(index_rows["edges"])
    targets = pc.index_in(target_ids, value_set=pa.array(ids)).fill_null(-1).to_numpy()
    graph = pruned_graph.to_padded_matrix(
        sources[targets >= 0], targets[targets >= 0], len(ids)
    )
    exact_queries = normalize_vectors(query_rows["embedding"])
    queries = exact_queries.astype(np.float32)
    seeds = pruned_graph.greedy_search(points, graph, medoids, queries, settings.beam)
    seeds = np.column_stack([seeds, np.arange(len(ids))]) if is_self_join else seeds
    in_range = pruned_graph.expand_range(
        points, graph, queries, seeds, settings.cosine_at(1.3) - 1e-4
    )

    # From here on, positions refer to the combined table of index and query rows.
    all_rows = (
        index_rows if is_self_join else pa.concat_tables([index_rows, query_rows])
    )
    a, b = np.nonzero(np.triu(in_range | in_range.T, 1) if is_self_join else in_range)
    a, b = _verify_pairs(
        all_rows, a if is_self_join else a + len(index_rows), b, settings.threshold
    )
    ids = all_rows["vec_id"].to_numpy()
    copies = all_rows["copies"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, np.concatenate([a, b]), copies[np.concatenate([b, a])])
    non_probe = (copies[a] > 0) & (copies[b] > 0)
    return [
        ids[links > 0],
        links[links > 0],
        ids[_find_component_roots(a[non_probe], b[non_probe], len(ids))][links > 0],
    ]


def _verify_pairs(
    rows: pa.Table, a: np.ndarray, b: np.ndarray, threshold: float
) -> tuple:
    """Return the pairs that meet the similarity threshold and share no earlier cluster."""
    vectors = normalize_vectors(rows["embedding"])
    current_cluster = rows["cluster"][0].as_py()
    row_indices, clusters = _flatten_lists(rows["clusters"])
    is_earlier = clusters < current_cluster
    cluster_codes = np.unique_inverse(clusters[is_earlier]).inverse_indices
    earlier = pruned_graph.to_padded_matrix(
        row_indices[is_earlier], cluster_codes, len(rows)
    )

    is_valid = np.zeros(len(a), bool)
    for start in range(0, len(a), 1 << 13):
        x = a[start : start + (1 << 13)]
        y = b[start : start + (1 << 13)]
        shares_cluster = (earlier[x, :, None] == earlier[y, None, :]) & (
            earlier[x, :, None] >= 0
        )
        is_similar = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= threshold
        is_valid[start : start + len(x)] = is_similar & ~shares_cluster.any(axis=(1, 2))
    return a[is_valid], b[is_valid]


def _find_component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges from `a` to `b`."""
    roots = np.arange(size)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parent row indices and values."""
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
    )
    return row_indices, pc.list_flatten(lists).to_numpy()


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(size)


def _generate_probes(vectors: DataFrame, settings: GraphSettings) -> DataFrame:
    """Generate probes (`copies` = 0) by rotating sampled vectors in random directions."""
    sample = _sample_vectors(
        vectors.filter("size(embedding) > 1"), settings.audit_size
    ).toArrow()
    ids = mix64(
        sample["vec_id"].to_numpy().view(np.uint64) + np.uint64(GOLDEN_RATIO_64)
    ).view(np.int64)
    rng = np.random.default_rng(0)
    cosine = settings.cosine_at(_PROBE_ANGLE)
    probes = []
    for rows, points in _group_by_dimension(sample["embedding"]).values():
        noise = rng.normal(size=points.shape)
        noise -= points * (noise * points).sum(axis=1, keepdims=True)
        noise *= (1 - cosine**2) ** 0.5 / np.linalg.norm(noise, axis=1, keepdims=True)
        probes += zip(ids[rows].tolist(), (cosine * points + noise).tolist())
    probes_df = literal_table(
        vectors.sparkSession, probes, "vec_id bigint, embedding array<float>"
    )
    return materialize(
        probes_df.withColumn("copies", F.lit(0).cast("long")).coalesce(1)
    )


def _estimate_recall(
    vectors: DataFrame, probes: DataFrame, results: DataFrame, settings: GraphSettings
) -> list[float | None]:
    """Estimate overall, non-core and probe recall. Each is None if its sample has no links."""
    core_members = materialize_for_join(
        results.filter("counted").join(probes, "vec_id", "left_anti")
    )
    pools = [
        vectors.join(core_members, "vec_id", how) for how in ("left_semi", "left_anti")
    ]
    samples = (
        _sample_vectors(pool, settings.audit_size).withColumn("pool", F.lit(pool_idx))
        for pool_idx, pool in enumerate([*pools, probes])
    )
    audited = union_all(samples).join(_count_links(results), "vec_id", "left").toArrow()
    found_links, true_links, copies, pool = _recalls(audited, vectors, settings)

    # Weight each sampled vector by the inverse of its pool's sampling rate.
    num_core = core_members.count()
    pool_sizes = np.maximum(
        [num_core, vectors.count() - num_core, 0], settings.audit_size
    )
    weights = copies.clip(1) * pool_sizes[pool]

    def weighted_mean(recalls: np.ndarray, mask: np.ndarray) -> float | None:
        return (
            float(np.average(recalls[mask], weights=weights[mask]))
            if mask.any()
            else None
        )

    # Links between exact duplicates can't be missed, so only the overall recall includes them.
    exact_links = (copies - 1).clip(0)
    overall = weighted_mean(
        (found_links + exact_links) / (true_links + exact_links), pool < 2
    )
    return [
        overall,
        weighted_mean(found_links / true_links, pool == 1),
        weighted_mean(found_links / true_links, pool == 2),
    ]


def _recalls(audited: pa.Table, vectors: DataFrame, settings: GraphSettings) -> tuple:
    """Return found and brute-force link counts, copies and pool for audited vectors with links."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        _group_by_dimension(audited["embedding"])
    )
    num_audited = len(audited)
    threshold = settings.threshold

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_audited, np.int64)
        for block in (
            b.slice(start, 1024) for b in batches for start in range(0, len(b), 1024)
        ):
            for dim, (rows, points) in _group_by_dimension(block["embedding"]).items():
                positions, queries = broadcast_queries.value.get(
                    dim, (rows[:0], points[:0])
                )
                query_idx, point_idx = np.nonzero(queries @ points.T >= threshold)
                np.add.at(
                    totals,
                    positions[query_idx],
                    block["copies"].to_numpy()[rows[point_idx]],
                )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "links": totals[totals > 0]}
        )

    totals = vectors.mapInArrow(count_links, "place bigint, links bigint").groupBy(
        "place"
    )
    totals = totals.agg(F.sum("links").alias("links")).toArrow()
    audited = audited.take(totals["place"])
    copies = audited["copies"].to_numpy()
    found_links = audited["links"].fill_null(0).to_numpy()
    true_links = totals["links"].to_numpy() - copies
    has_links = true_links > 0
    return (
        found_links[has_links],
        true_links[has_links],
        copies[has_links],
        audited["pool"].to_numpy()[has_links],
    )


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its row indices and unit vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    rows_by_dim = {int(dim): np.flatnonzero(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (rows, normalize_vectors(vectors.take(rows)))
        for dim, rows in rows_by_dim.items()
    }
