"""CLI tests for the jobs that have no other end-to-end coverage."""

import pytest

from shelfrank.llm import queries
from shelfrank.llm.__main__ import main
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "job, table, key",
    [
        ("toxicity_severity", "documents", "doc_id"),
        ("near_duplicate_documents", "documents", "doc_id"),
        ("near_duplicate_embeddings", "embeddings", "vec_id"),
    ],
)
def test_job_writes_one_row_per_id(
    spark, checked_writes, small_dir, tmp_path, job, table, key
):
    main([job, small_dir, str(tmp_path / "result")])
    actual = spark.read.parquet(str(tmp_path / "result")).select(key)
    assert_same_rows(
        actual, collect_rows(queries.read_table(spark, small_dir, table).select(key))
    )
