"""DataFrame helpers: size-checked broadcasts, sampling, partitioning and connected components."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.graphs import connected_components
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize

BROADCAST_BYTES = 32 << 20


def materialize_for_join(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Materialize a table for a join with the corpus, adding a broadcast hint if it is small.

    Larger tables use a shuffle join, with the same result. Without the hint, Spark would shuffle
    the texts before discovering that the other side is small enough to broadcast.
    """
    materialized = materialize(df)
    size_bytes = materialized.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(materialized) if size_bytes <= BROADCAST_BYTES else materialized


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` documents by ID hash, returning `doc_id`, `label` and `text`.

    Null IDs and labels are dropped. If an ID has several labels or texts, the maximum is used.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(
    df: DataFrame, row_size: Column, partition_size: int
) -> int:
    """Return how many partitions of `partition_size` the rows need, at least `shuffle_partitions`."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(ceil(total_size / partition_size), shuffle_partitions(df))


def block_count(group_size: Column, block_size: int) -> Column:
    """Return the number of blocks of about `block_size` needed to hold a group."""
    return F.ceil(group_size / block_size).cast("int")


def assign_block(key: str, num_blocks: Column | str, seed: int = 0) -> Column:
    """Hash keys uniformly into blocks. The assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), num_blocks).cast("int")


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Map each `node` of the (`source`, `target`) edges to its component's minimum, `class_id`."""
    components = materialize(connected_components(edges))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return lookup_join(components, min_nodes, ["component"]).select("node", "class_id")
