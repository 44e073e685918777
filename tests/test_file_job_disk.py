"""Test raw file compression, which limits the disk usage of the raw-file job."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from shelfrank.schema import PRODUCTS, TABLES
from shelfrank.sources.delimited import read_table, write_table
from tests.support import assert_same_rows, make_table


def input_files(*tables) -> list[Path]:
    return [Path(urlparse(uri).path) for table in tables for uri in table.inputFiles()]


def test_compressed_raw_files_round_trip(spark, tmp_path):
    rows = [(1, 2.0, 'a,"b"\nc'), (2, None, None)]
    write_table(
        make_table(spark, PRODUCTS, rows), PRODUCTS, str(tmp_path), compress=True
    )
    table_dir = tmp_path / PRODUCTS.file_name
    assert {part.suffix for part in table_dir.glob("part-*")} == {".gz"}
    assert_same_rows(read_table(spark, PRODUCTS, str(table_dir)), rows)
