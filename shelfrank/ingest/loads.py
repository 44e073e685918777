"""Audit delivered files and append their lines to typed tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.ingest.intake import IngestionLedger
from shelfrank.operators.concurrent import run_concurrently
from shelfrank.schema import TABLES, Table
from shelfrank.sources.deliveries import (
    FAULTS,
    files_of,
    missing_column_count,
    parse_lines,
)
from shelfrank.storage.versioned import AppendTable


def audit(deliveries: DataFrame) -> DataFrame:
    """For each file of a known table, count missing columns and lines by first validation error."""
    files = files_of(deliveries, TABLES).select(
        "file_id", "file_name", missing_column_count(TABLES).alias("missing_columns")
    )
    line_counts = (
        parse_lines(deliveries, TABLES)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_lines"),
            *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
            F.count_if(F.isnull("fault")).alias("valid_lines"),
        )
    )
    return files.join(line_counts, "file_id", "left").fillna(0)


def load_tables(
    deliveries: DataFrame,
    tables: Sequence[Table],
    folder: str,
    skip_resent: bool = False,
) -> dict[Table, DataFrame]:
    """Append the valid lines of new files to their typed tables, and return those tables.

    Every row keeps its source `file_id` and `line_no` for lineage.
    """
    spark = deliveries.sparkSession
    lineage_ddl = "file_id bigint, line_no int"
    targets = {
        table: AppendTable(
            spark, f"{folder}/{table.name}", f"{lineage_ddl}, {table.ddl}"
        )
        for table in tables
    }

    def append_batch(version: int, lines: DataFrame) -> None:
        writes = [
            partial(targets[t].write, version, files_of(lines, [t])) for t in tables
        ]
        run_concurrently(spark, *writes)

    ingestion = IngestionLedger(spark, folder, tables, skip_resent)
    ingestion.load(deliveries, append_batch)
    committed_versions = ingestion.ledger.versions()
    return {table: targets[table].read(committed_versions) for table in tables}
