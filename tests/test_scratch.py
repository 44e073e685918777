"""Tests that scratch tables and shuffle files are cleaned up eagerly and nothing else is deleted."""

import time
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.graphs import pagerank
from shelfrank.storage.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    release,
    scratch_path,
)
from tests.support import collect_rows


def input_files(df: DataFrame) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def shuffle_files(spark: SparkSession) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_release_deletes_scratch_tables_and_ignores_other_dataframes(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "mine"))
    source_df = spark.read.parquet(str(tmp_path / "mine"))
    scratch_df = materialize(source_df)
    release(source_df, scratch_df.filter("id > 1"))
    assert all(
        file.exists() for file in [*input_files(source_df), *input_files(scratch_df)]
    )
    release(scratch_df, scratch_df)
    assert not any(file.exists() for file in input_files(scratch_df))


def test_partitioned_scratch_table_preserves_column_types(spark):
    scratch_df = materialize(
        spark.range(4).selectExpr("id", "id > 2 AS large"), "large"
    )
    assert collect_rows(scratch_df.filter("large")) == [(3, True)]


def test_shuffle_cleanup_deletes_files_and_restores_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    files_before = shuffle_files(spark)
    original_value = spark.conf.get(config_key)
    scratch_df = materialize_with_shuffle_cleanup(
        spark.range(1000).selectExpr("id % 10 AS digit").distinct()
    )
    deadline = time.monotonic() + 5
    while shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not shuffle_files(spark) - files_before
    assert spark.conf.get(config_key) == original_value and scratch_df.count() == 10


def test_pagerank_iterations_do_not_accumulate_scratch_tables(spark):
    scratch_root = Path(scratch_path(spark, "probe")).parent
    paths_before = set(scratch_root.iterdir())
    edges_df = spark.range(6).selectExpr(
        "id AS source", "(id + 1) % 6 AS target", "1 AS weight"
    )
    assert pagerank(spark.range(6).toDF("node"), edges_df, iterations=4).count() == 6
    assert len(set(scratch_root.iterdir()) - paths_before) == 2
