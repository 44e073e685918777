"""Test shard assignment against a pure-Python prefix sum."""

import random
import zlib
from collections import Counter

import pytest

from shelfrank.llm import queries
from shelfrank.llm.sharding import assign_shards, with_size, write_shards
from shelfrank.sources.literal import literal_table
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def reference_shard_assignments(
    sizes: list[tuple[int, int]], num_shards: int
) -> list[tuple]:
    total = sum(size for _, size in sizes)
    offset = 0
    shard_counts = Counter()
    rows = []
    for doc_id, size in sorted(sizes):
        shard = (2 * offset + size) * num_shards // (2 * total)
        rows.append((doc_id, size, shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    return rows


@pytest.mark.parametrize("shards, unit", [(1, 1), (9, 1), (4000, 10**13)])
def test_shard_assignments_match_prefix_sum_reference(
    spark, like_a_cluster, shards, unit
):
    rng = random.Random(shards)
    sizes = [
        (n, unit * rng.choice([1, 2, 30, 400])) for n in rng.sample(range(10**6), 500)
    ]
    df = literal_table(spark, sizes, "doc_id bigint, size bigint")
    assert_same_rows(
        assign_shards(df, shards), reference_shard_assignments(sizes, shards)
    )


def test_assigns_slots_to_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows()))
    sharded = assign_shards(with_size(docs), 3).select(
        "doc_id", "shard", "slot", "part"
    )
    assignments = [
        (None, 0, 0),
        (-6, 1, 0),
        (-4, 2, 0),
        (-4, 2, 1),
        (-3, 2, 2),
        (-2, 2, 3),
        (-1, 2, 4),
    ]
    assert_same_rows(sharded, [(*assignment, "mine") for assignment in assignments])
    assert assign_shards(with_size(docs.filter("false")), 3).isEmpty()
    invalid_sizes = literal_table(
        spark, [(1, None), (2, -5)], "doc_id bigint, size bigint"
    )
    assert_same_rows(assign_shards(invalid_sizes, 3), [(1, None, 0, 0), (2, -5, 0, 1)])


def test_written_shards_preserve_document_order(spark, tmp_path):
    write_shards(
        make_documents(spark, [(n, "é" * 5) for n in range(12)]),
        str(tmp_path / "out"),
        3,
    )
    for shard in range(3):
        stored = spark.read.parquet(str(tmp_path / "out" / f"shard={shard}"))
        assert collect_rows(stored.select("doc_id", "size")) == [
            (4 * shard + n, 26) for n in range(4)
        ]


def test_manifest_lists_every_document(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    texts = dict(collect_rows(docs.select("doc_id", "text")))
    sizes = [(doc_id, len(text.encode()) + 16) for doc_id, text in texts.items()]
    expected = [
        (doc_id, size, zlib.crc32(texts[doc_id].encode()), "bytes", shard, slot, None)
        for doc_id, size, shard, slot in reference_shard_assignments(sizes, 40)
    ]
    assert_same_rows(queries.balanced_shards(spark, small_dir), expected)
