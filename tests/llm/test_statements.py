"""Test that corpus jobs with reference SQL return the same columns and rows as that SQL."""

import duckdb
import pytest

from shelfrank.llm import queries, statements
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.filter_interactions, statements.FILTER_INTERACTIONS_SQL),
        (queries.phrase_collocations, statements.PHRASE_COLLOCATIONS_SQL),
    ],
    ids=["filter_interactions", "phrase_collocations"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.register(name, queries.read_table(spark, medium_dir, name).toArrow())
    result = job(spark, medium_dir)
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    rows = expected.fetchall()
    assert len(rows) > 100
    assert_same_rows(result, rows)
