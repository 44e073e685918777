"""Helpers for comparing results with each other, with literal rows and with DuckDB queries."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.sql import load_statement
from shelfrank.schema import TABLES, Table
from shelfrank.sources.literal import literal_table

TABLE_NAMES = [*(table.name for table in TABLES), "delivered_files", "withheld_clicks"]

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
_RANKING_LINE = re.compile(
    r"(\d) qid:(\d+)"
    + "".join(rf" {feature_id}:(-?\d+\.\d{{4}})" for feature_id in range(1, 31))
)


def make_table(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    return literal_table(spark, rows, table.ddl)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection.sql(sql)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        rows_match = got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        )
        assert rows_match, f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, types)), df.dtypes
    try:
        assert_same_rows(df, expected.fetchall())
    except AssertionError as error:
        raise AssertionError(f"on {data_dir}: {error}") from None


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`, which is the final adaptive plan once it is collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no cross joins, row-at-a-time Python UDFs or unpartitioned windows."""
    plan = physical_plan(df)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]
