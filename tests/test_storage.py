"""Tests for scratch storage and versioned tables."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest

from shelfrank.sources.literal import literal_table
from shelfrank.storage.scratch import materialize, shared_folder
from shelfrank.storage.versioned import KeyedTable, SumTable
from tests.support import assert_same_rows

DDL = "key int, value string"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in scratch_df.inputFiles()
    )
    assert_same_rows(scratch_df, [(0,), (1,), (2,)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_keyed_table_upserts_match_reference_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DDL, ["key"], max_changes=2)
    rng, expected = random.Random(5), {}
    assert table.read().isEmpty()
    for version in range(8):
        previous_state = dict(expected)
        keys = rng.sample(range(9), version % 5)
        changes = {key: rng.choice([None, f"v{version}"]) for key in keys}
        expected.update(changes)
        table.upsert(version, literal_table(spark, changes.items(), DDL))
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(before=version), previous_state.items())
    assert len(list((tmp_path / "snapshots").iterdir())) == 3


@pytest.mark.parametrize("finished", [False, True])
def test_retried_version_overwrites_first_attempt(spark, stopping, tmp_path, finished):
    table = KeyedTable(spark, str(tmp_path), DDL, ["key"])
    table.initialize(literal_table(spark, [(1, "old")], DDL))
    with stopping("changes", finished=finished):
        table.upsert(1, literal_table(spark, [(1, "attempt")], DDL))
    assert_same_rows(table.read(), [(1, "attempt" if finished else "old")])

    table.initialize(literal_table(spark, [(1, "ignored")], DDL))
    table.upsert(1, literal_table(spark, [(2, "new")], DDL))
    assert_same_rows(table.read(), [(1, "old"), (2, "new")])


def test_sum_table_compacts_only_small_versions(spark, tmp_path):
    ddl = "key bigint, amount bigint"
    totals = Counter()
    table = SumTable(spark, str(tmp_path), ddl, "amount")
    for version, keys in enumerate(
        [range(500), *(range(n, 600, 100) for n in range(6))]
    ):
        totals.update(keys)
        for _ in range(2 if version == 2 else 1):
            table.add(version, literal_table(spark, [(key, 1) for key in keys], ddl))
    assert_same_rows(table.read(), totals.items())
    versions = {uri.split("/")[-2] for uri in table.read().inputFiles()}
    assert "version=00000000" in versions and len(versions) <= 3
