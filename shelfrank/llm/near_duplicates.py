"""Cluster near-duplicate documents by finding candidates with ProbMinHash LSH and verifying them.

An LSH bucket can hold any number of documents, so candidate pairs are never enumerated:

1. Documents with identical weighted shingles are linked to the one with the lowest id. Only that
   representative is processed further.
2. Buckets with the same lowest document id are merged into one candidate group.
3. Each group is verified in one task, which returns a spanning forest of its clusters. Large groups
   are split into slices using two hash seeds, and a document joins only the largest of its large
   groups. Each document connects its two slices, so near-duplicates merge into one cluster with
   linear work.
4. To cover pairs that never shared a slice, an exact prefix filter finds the members of large groups
   that could still match another cluster. Pages that only share a template are pruned here.
5. The remaining candidates are compared with their most likely match. Only groups that are still
   unresolved, and too large for one task, fall back to block-wise pairwise comparison.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import probminhash
from shelfrank.llm.prefix_filter import group_prefix_candidates, build_prefix_index
from shelfrank.llm.support.batches import (
    add_text_columns,
    map_groups,
    matrix_to_list_array,
    to_str_list,
)
from shelfrank.llm.support.tables import (
    block_count,
    assign_block,
    assign_component_ids,
    estimate_partition_count,
    materialize_for_join,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize, release

# Added to each document's character count, so size limits also bound the documents per block.
_DOCUMENT_OVERHEAD = 6000


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    With the default bands, the false negative rate for a pair at the threshold is 1 in 17,000.
    Slice and block sizes, in characters, bound task memory without affecting recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    slice_size: int = 900_000
    block_size: int = 6_000_000


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster rows with an integer `doc_id` and a `text`; return `doc_id`, `class_id` and `kept`.

    Two documents match if the probability Jaccard similarity of their weighted word shingles is at
    least the threshold, ignoring case and punctuation. `class_id` is the lowest id in the connected
    component, and only that document is marked `kept`.

    Null text is treated as empty. Texts without words match only identical texts, and texts shorter
    than a shingle match only texts with the same words. Texts are never truncated. Rows that share
    an id count as one document, which can match on any of their texts; rows with a null id are
    dropped. Empty input gives an empty result, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    ddl = "digest binary, size bigint, bands array<bigint>"
    sketches = materialize(
        add_text_columns(docs, partial(_sketch_texts, settings), ddl).drop("text")
    )
    min_exprs = (F.min(name).alias(name) for name in ("doc_id", "size", "bands"))
    unique_docs = materialize(
        sketches.groupBy("digest").agg(*min_exprs, F.count("*").alias("n"))
    )
    targets = materialize_for_join(
        unique_docs.filter("n > 1").selectExpr("digest", "doc_id AS target"), 64
    )
    exact_edges = sketches.selectExpr("digest", "doc_id AS source").join(
        targets, "digest"
    )
    members = materialize(_build_candidate_groups(unique_docs, settings))
    large_groups = materialize(
        _select_largest_groups(members.filter("slices > 1"), settings)
    )

    cells = _assign_slice_cells(members.filter("slices = 1").unionByName(large_groups))
    edges = _verified_links(cells, docs, settings)
    edges = edges.unionByName(exact_edges.filter("source != target").drop("digest"))
    clusters = materialize(assign_component_ids(edges))
    release(unique_docs, members)
    if not large_groups.isEmpty():
        clusters = _resolve_large_groups(large_groups, clusters, docs, settings)

    clustered = _with_class_ids(sketches.select("doc_id").distinct(), clusters)
    return clustered.withColumn("kept", F.col("class_id") == F.col("doc_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the documents that `cluster_near_duplicates` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a null id
    are all retained.
    """
    id_flags = docs.groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))
    clustered = cluster_near_duplicates(docs, settings).join(id_flags, "doc_id")
    duplicate_ids = materialize_for_join(
        clustered.filter("repeated OR NOT kept").select("doc_id", "kept")
    )
    first_row = F.min_by(
        F.struct("*"), F.struct("text", F.to_json(F.struct("*")))
    ).alias("row")
    repeated = docs.join(duplicate_ids.filter("kept"), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    unique = docs.join(duplicate_ids, "doc_id", "left_anti")
    return unique.unionByName(repeated.agg(first_row).select("row.*")).to(
        docs.schema.toNullable()
    )


def _sketch_texts(settings: NearDuplicateSettings, texts: list[str]) -> list:
    bags = probminhash.build_shingle_bags(texts, settings.shingle_words)
    signatures = probminhash.compute_signatures(
        bags, settings.bands * settings.band_size
    )
    return [
        [bag.digest() for bag in bags],
        [len(text) + _DOCUMENT_OVERHEAD for text in texts],
        matrix_to_list_array(probminhash.compute_band_keys(signatures, settings.bands)),
    ]


def _build_candidate_groups(
    unique_docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Group shared buckets by lowest id (`first`), with `doc_id`, `size` and `slices` per member."""
    entries = unique_docs.select("doc_id", "size", F.explode("bands").alias("bucket"))
    shared_buckets = materialize_for_join(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    by_member = entries.join(shared_buckets, "bucket").groupBy("first", "doc_id")
    members = materialize(by_member.agg(F.max("size").alias("size")))
    return _with_slice_count(members, settings.slice_size)


def _with_slice_count(members: DataFrame, slice_size: int) -> DataFrame:
    slice_count = block_count(F.sum("size"), slice_size).alias("slices")
    return lookup_join(members, members.groupBy("first").agg(slice_count), ["first"])


def _select_largest_groups(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    largest_group = F.expr("min_by(first, (-slices, first)) AS first")
    assignments = members.groupBy("doc_id").agg(
        largest_group, F.max("size").alias("size")
    )
    return _with_slice_count(assignments, settings.slice_size)


def _resolve_large_groups(
    members: DataFrame,
    clusters: DataFrame,
    docs: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Update the clusters with all remaining matches between members of large groups."""

    def merge_clusters(current: DataFrame, cells: DataFrame) -> DataFrame:
        edges = materialize(_verified_links(cells, docs, settings))
        if edges.isEmpty():
            return current
        return materialize(
            assign_component_ids(edges.union(current.toDF("source", "target")))
        )

    num_groups = estimate_partition_count(members, F.col("size"), settings.block_size)
    grouped = members.select(
        "doc_id", "size", assign_block("doc_id", F.lit(num_groups)).alias("cell")
    )
    texts = _cell_texts(_with_class_ids(grouped, clusters), docs)
    prefixes = materialize(
        build_prefix_index(
            texts, num_groups, settings.shingle_words, settings.threshold
        )
    )
    candidates = materialize(group_prefix_candidates(prefixes, settings.threshold))
    if candidates.isEmpty():
        return clusters

    candidates = materialize(_with_slice_count(candidates, settings.block_size))
    clusters = merge_clusters(clusters, _build_star_cells(candidates))
    unresolved = candidates.filter("slices > 1")
    if unresolved.isEmpty():
        return clusters
    prefixes = _with_class_ids(
        prefixes.join(unresolved, "doc_id", "left_semi"), clusters
    )
    candidates = materialize(
        group_prefix_candidates(materialize(prefixes), settings.threshold)
    )
    return merge_clusters(clusters, _build_pairwise_cells(candidates, settings))


def _with_class_ids(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.drop("class_id").join(
        clusters.toDF("doc_id", "class_id"), "doc_id", "left"
    )
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _build_star_cells(members: DataFrame) -> DataFrame:
    """Build one cell per slice of a candidate group, replicating its `first` document to each."""
    own_slice = F.when(
        F.col("doc_id") != F.col("first"), F.array(assign_block("doc_id", "slices"))
    )
    slices = F.explode(F.coalesce(own_slice, F.expr("sequence(0, slices - 1)"))).alias(
        "slice"
    )
    cell = F.xxhash64("first", "slice").alias("cell")
    return members.select("*", slices).select(cell, "doc_id", "class_id")


def _assign_slice_cells(members: DataFrame) -> DataFrame:
    slice_ids = F.array_distinct(
        F.array(*(assign_block("doc_id", "slices", seed) for seed in (1, 2)))
    )
    return members.select(
        "first", "doc_id", F.explode(slice_ids).alias("slice")
    ).select(
        F.xxhash64("first", "slice").alias("cell"),
        "doc_id",
        F.col("doc_id").alias("class_id"),
    )


def _build_pairwise_cells(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build cells covering every pair in a group, except pairs within its largest cluster."""
    layouts = (
        members.groupBy("first", "class_id")
        .agg(F.sum("size").alias("size"))
        .groupBy("first")
        .agg(
            F.max(F.struct("size", "class_id"))["class_id"].alias("main"),
            block_count(F.max("size"), settings.block_size).alias("inner"),
            block_count(F.sum("size") - F.max("size"), settings.block_size).alias(
                "outer"
            ),
        )
        .filter("outer > 0")
    )
    # Blocks outside the largest (`main`) cluster are numbered first.
    in_main = F.col("class_id") == F.col("main")
    outer = F.col("outer")
    block_id = F.when(in_main, outer + assign_block("doc_id", "inner")).otherwise(
        assign_block("doc_id", outer)
    )
    partners = F.sequence(
        F.lit(0), F.when(in_main, outer).otherwise(outer + F.col("inner")) - 1
    )
    block_pairs = lookup_join(members, layouts, ["first"], "inner").select(
        "first",
        "doc_id",
        "class_id",
        block_id.alias("own"),
        F.explode(partners).alias("partner"),
    )
    cell = F.xxhash64("first", F.least("own", "partner"), F.greatest("own", "partner"))
    return block_pairs.select(cell.alias("cell"), "doc_id", "class_id")


def _cell_texts(cells: DataFrame, docs: DataFrame) -> DataFrame:
    """Join texts to cells and repartition by `cell` (as `route`), deduplicating in that shuffle."""
    routed = cells.withColumn("route", F.col("cell").cast("long")).drop("cell")
    return (
        docs.join(materialize_for_join(routed), "doc_id")
        .repartition("route")
        .distinct()
    )


def _verified_links(
    cells: DataFrame, docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    find_edges = partial(_find_spanning_edges, settings)
    return map_groups(
        _cell_texts(cells, docs), ["route"], find_edges, "source bigint, target bigint"
    )


def _find_spanning_edges(
    settings: NearDuplicateSettings, cell: pa.Table
) -> list[list[int]]:
    """Return verified edges that form a spanning forest over the cell's clusters."""
    doc_ids = cell["doc_id"].to_pylist()
    cluster_ids = cell["class_id"].to_numpy().copy()
    bags = probminhash.build_shingle_bags_batched(
        to_str_list(cell["text"]), settings.shingle_words
    )
    is_candidate = np.triu(
        probminhash.similarity_upper_bounds(bags) >= settings.threshold - 1e-3, 1
    )

    sources, targets = [], []
    for a in np.flatnonzero(is_candidate.any(axis=1)):
        for b in np.flatnonzero(is_candidate[a] & (cluster_ids != cluster_ids[a])):
            if cluster_ids[b] == cluster_ids[a]:
                continue
            if (
                probminhash.probability_jaccard(bags[a], bags[b])
                >= settings.threshold - 1e-9
            ):
                cluster_ids[cluster_ids == cluster_ids[b]] = cluster_ids[a]
                sources.append(doc_ids[a])
                targets.append(doc_ids[b])
    return [sources, targets]
