"""Overlapping vector clusters from hierarchical spherical k-means, fitted level by level in Spark.

Each cluster is split using centroids fitted on a bounded sample of its members. Centroids are never
collected or broadcast, so the number of clusters can grow with the data.
"""

from collections.abc import Callable
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.support.batches import (
    as_matrix,
    map_cogroups,
    map_groups,
    matrix_to_list_array,
)
from shelfrank.llm.support.tables import block_count, assign_block
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize

SAMPLE_PER_CENTROID = 32
_ASSIGN_BATCH_SIZE = 4096


def assign_overlapping_clusters(
    vectors: DataFrame, cluster_size: int, overlap: int, fan_out: int, max_cosine: float
) -> DataFrame:
    """Add the `overlap` nearest `clusters`, nearest first, to distinct (`vec_id`, `embedding`) rows.

    Also adds `cosine`, the similarity to the nearest centroid. Each cluster holds about
    `cluster_size` vectors of the same dimension. Similarity between sibling centroids never exceeds
    `max_cosine`, so a group of near-duplicates forms larger clusters instead of being split.
    """
    target_clusters = max(vectors.count() * overlap / cluster_size, 2)
    num_levels = ceil(log(target_clusters, fan_out))
    fan_out = min(fan_out, 2 * ceil(target_clusters ** (1 / num_levels)))
    assigned = vectors.withColumn("clusters", F.array(F.size("embedding").cast("long")))
    for level in range(num_levels):
        members = assigned.select(
            "vec_id", "embedding", F.explode("clusters").alias("cluster")
        )
        target_size = cluster_size if level else max(cluster_size // overlap, 1)
        candidates = _nearest_children(
            members, target_size, overlap, fan_out, max_cosine
        )
        candidate = F.struct("cosine", F.xxhash64("cluster", "child").alias("cluster"))
        top_candidates = F.slice(
            F.sort_array(F.collect_list(candidate), asc=False), 1, overlap
        )
        nearest = candidates.groupBy("vec_id").agg(
            top_candidates["cluster"].alias("clusters"), F.max("cosine").alias("cosine")
        )
        assigned = materialize(vectors.join(nearest, "vec_id"))
    return assigned


def normalize_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision, scaling first to avoid overflow when squaring."""
    matrix = as_matrix(column).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, k: int, max_cosine: float) -> np.ndarray:
    """Fit up to `k` unit centroids with pairwise cosine similarity of at most `max_cosine`."""

    def deduplicate_centroids(centroids: np.ndarray) -> np.ndarray:
        return centroids[~np.tril(centroids @ centroids.T > max_cosine, -1).any(axis=1)]

    seed_indices = np.random.default_rng(0).permutation(len(points))[:k]
    centroids = deduplicate_centroids(points[seed_indices])
    for _ in range(6):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            _apply_in_batches(lambda rows: (rows @ centroids.T).argmax(1), points),
            points,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = deduplicate_centroids(
            np.divide(sums, norms, out=centroids, where=norms > 1e-6)
        )
    return centroids


def _nearest_children(
    members: DataFrame, target_size: int, overlap: int, fan_out: int, max_cosine: float
) -> DataFrame:
    count = F.count("*")
    cluster_stats = materialize(
        members.groupBy("cluster").agg(
            count.alias("n"),
            F.min("vec_id").alias("first"),
            F.least(block_count(count, target_size), F.lit(fan_out)).alias("children"),
            block_count(count, _ASSIGN_BATCH_SIZE).alias("parts"),
        )
    )
    members = lookup_join(members, cluster_stats, ["cluster"])
    is_sampled = F.pmod(
        F.xxhash64("vec_id", "cluster"), "n"
    ) < SAMPLE_PER_CENTROID * F.col("children")
    sample = members.filter(is_sampled | (F.col("vec_id") == F.col("first")))
    schema = "cluster bigint, parts int, child int, centroid array<double>"
    centroids = materialize(
        map_groups(sample, ["cluster"], partial(_fit_centroids, max_cosine), schema)
    )

    block_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return map_cogroups(
        members.withColumn("part", assign_block("vec_id", "parts")),
        centroids.withColumn("part", block_ids),
        ["cluster", "part"],
        partial(_assign_to_centroids, overlap),
        "vec_id bigint, cluster bigint, child int, cosine double",
    )


def _fit_centroids(max_cosine: float, sample: pa.Table) -> list:
    points = normalize_vectors(sample.sort_by("vec_id")["embedding"])
    centroids = spherical_kmeans(points, sample["children"][0].as_py(), max_cosine)
    head = sample.slice(0, len(centroids))
    return [
        head["cluster"],
        head["parts"],
        np.arange(len(centroids)),
        matrix_to_list_array(centroids),
    ]


def _assign_to_centroids(overlap: int, rows: pa.Table, children: pa.Table) -> list:
    similarities = (
        normalize_vectors(rows["embedding"])
        @ as_matrix(children.sort_by("child")["centroid"]).T
    )
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :overlap]
    row_indices = np.repeat(np.arange(len(rows)), nearest.shape[1])
    keys = [rows[name].take(row_indices) for name in ("vec_id", "cluster")]
    return [*keys, nearest.ravel(), similarities[row_indices, nearest.ravel()]]


def _apply_in_batches(
    func: Callable[[np.ndarray], np.ndarray], points: np.ndarray
) -> np.ndarray:
    batches = np.split(
        points, range(_ASSIGN_BATCH_SIZE, len(points), _ASSIGN_BATCH_SIZE)
    )
    return np.concatenate([func(batch) for batch in batches])
