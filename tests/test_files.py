"""Tests for reading raw delimited files, exporting ranker text files and importing its scores."""

import random
import re
from datetime import date
from math import log2
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfrank.cli import main
from shelfrank.plans import analysis, sql
from shelfrank.schema import CLICKS, PRODUCTS, QUALITY, SEARCHES, TABLES
from shelfrank.sources.delimited import read_table, write_table
from shelfrank.sources.literal import literal_table
from tests.odd_log import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, collect_rows, make_table


def read_part_files(folder: Path) -> list[list[str]]:
    """Return the lines of each part file, ordered by file name."""
    return [part.read_text().splitlines() for part in sorted(folder.glob("part-*"))]


def test_read_table_matches_columns_by_name_and_ignores_extras(spark, tmp_path):
    path = tmp_path / "searches.csv"
    path.write_text(
        "is.test;items;userId;searchstring.tokens;eventdate;duration;sessionId;queryId\r\n"
        "TRUE;1,2;oops; a,b ;2024-02-29;0;5000000001;1\r\n"
        'NA;;;"";NA;;NA;2\r\n'
    )
    expected = [
        (1, 5000000001, 0, date(2024, 2, 29), " a,b ", "1,2", True),
        (2, *[None] * 6),
    ]
    assert_same_rows(read_table(spark, SEARCHES, str(path)), expected)


@pytest.mark.parametrize(
    "line_breaks", [[], ["a\nb", "a\r\nb", "a\rb", "\n", '"\n";', "end\r"]]
)
def test_special_characters_round_trip(spark, tmp_path, line_breaks):
    # Synthetic edge-case product names.
    names = [
        "a;b",
        'say "hi"',
        '"',
        '""',
        '"a"',
        "back\\",
        '\\"',
        " a ",
        " ",
        "\t",
        "#a",
        "na",
    ]
    names += [
        "NA ",
        "null",
        "caf\u00e9",
        "cafe\u0301",
        "\U0001f45f",
        "a\x00b",
        "\u2028",
        None,
    ]
    prices = [1e-9, -0.1, 1e300, float("nan"), float("inf"), None]
    rows = [(n, prices[n % 6], name) for n, name in enumerate(names + line_breaks)]
    write_table(make_table(spark, PRODUCTS, rows), PRODUCTS, str(tmp_path))
    assert_same_rows(
        read_table(spark, PRODUCTS, str(tmp_path / PRODUCTS.file_name)), rows
    )


@pytest.mark.parametrize(
    "cell, name", [('"a;b"', "a;b"), ('tv,32"', 'tv,32"'), ('"a"";"', 'a";')]
)
def test_large_file_is_split_into_multiple_partitions(
    spark, configure, tmp_path, cell, name
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    path = tmp_path / "products.csv"
    path.write_text("itemId;pricelog2;product.name.tokens\n" + f"1;2.5;{cell}\n" * 500)
    matching_df = read_table(spark, PRODUCTS, str(path)).filter(
        F.col("name_tokens") == name
    )
    partition_counts_df = matching_df.groupBy(F.spark_partition_id()).count()
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert len(sizes) > 3 and sum(sizes) == 500


@pytest.mark.parametrize(
    "line, message",
    [
        ("1;2;3x", "itemId must be a bigint, not 3x"),
        ("1;2;3.5", "itemId must be a bigint, not 3.5"),
        ("NA;2;3", "queryId must be a bigint, not missing"),
        ("1;2", "MALFORMED_RECORD"),
    ],
)
def test_malformed_line_raises_error(spark, tmp_path, line, message):
    # The input lines are synthetic and deliberately malformed.
    path = tmp_path / "clicks.csv"
    path.write_text(f"queryId;timeframe;itemId\n{line}\n")
    with pytest.raises(Exception, match=message):
        read_table(spark, CLICKS, str(path)).collect()


def test_reads_files_written_by_other_tools(spark, tmp_path):
    path = tmp_path / "quality.csv"
    path.write_text(
        '"queryId",qndcg,\n1,nan,0\n2,NaN,1\n\n3.0,1e-05,2\n', encoding="utf-8-sig"
    )
    expected = [(1, float("nan")), (2, float("nan")), (3, 0.00001)]
    assert_same_rows(read_table(spark, QUALITY, str(path)), expected)


@pytest.fixture
def raw_and_parquet(tmp_path):
    """Write the edge-case tables as raw files with shuffled rows and columns, and as Parquet."""
    rng = random.Random(4)
    tables = make_edge_case_tables()
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()

    def format_cell(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return {"None": "NA", "nan": "NaN"}.get(str(value), str(value))

    for table in TABLES:
        rows = rng.sample(tables[table.name], len(tables[table.name]))
        column_order = rng.sample(range(len(table.fields)), len(table.fields))
        header = [table.fields[i].header for i in column_order]
        lines = [header, *([format_cell(row[i]) for i in column_order] for row in rows)]
        (raw_dir / table.file_name).write_text(
            "\n".join(map(table.separator.join, lines))
        )
        tables[table.name] = [
            tuple(None if v in ("", "NA") else v for v in row) for row in rows
        ]
    return str(raw_dir), write_tables(tmp_path / "tables", tables)


def test_evaluate_scores_rankings_against_judgments_file(spark, tmp_path):
    ranks = [*((1, item, item) for item in range(1, 12)), (2, 5, 1), (3, 5, 1)]
    ranked_path = tmp_path / "ranked"
    judgments_path = tmp_path / "judgments.txt"
    ddl = "query_id bigint, item_id bigint, new_rank int"
    literal_table(spark, ranks, ddl).write.parquet(str(ranked_path))
    judgments_path.write_text(
        "1 11 2\n1 3 0\n1 3 1\n1 3 1\n1 99 1\n2 5 0\n\n3 6 1\n4 5 2\n"
    )
    main(["evaluate", str(ranked_path), str(judgments_path), str(tmp_path)])

    ideal_dcg = 3 + 1 / log2(3) + 1 / 2
    ndcg = (1 / 2 + 3 / log2(12)) / ideal_dcg
    ndcg_at_10 = 1 / 2 / ideal_dcg
    metrics = [(1, 11, 3, ndcg, ndcg_at_10, 1 / 3), (3, 1, 1, 0.0, 0.0, 0.0)]
    metrics.append((2, 1, 0, None, None, None))
    totals = {"ndcg": ndcg, "ndcg_at_10": ndcg_at_10, "reciprocal_rank": 1 / 3}
    means = [(metric, 2, total / 2) for metric, total in totals.items()]
    assert_same_rows(spark.read.parquet(str(tmp_path / "metrics")), metrics)
    assert_same_rows(spark.read.parquet(str(tmp_path / "means")), means)


def test_displayed_order_ndcg_writes_valid_quality_file(spark, odd_dir, tmp_path):
    scores_df = analysis.displayed_order_ndcg(spark, odd_dir, str(tmp_path))
    assert {part[0] for part in read_part_files(tmp_path / QUALITY.file_name)} == {
        "queryId,qndcg"
    }
    written_df = read_table(spark, QUALITY, str(tmp_path / QUALITY.file_name))
    assert_same_rows(written_df, collect_rows(scores_df.select("query_id", "ndcg")))


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, capsys
):
    analysis.daily_ranking_metrics(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*IsNotNull\(search_tokens\)", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(is_test,", plan)
    assert "duration" not in plan and "timeframe" not in plan
