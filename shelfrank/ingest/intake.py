"""Exactly-once ingestion of delivered files, with a quarantine for invalid lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.concurrent import run_concurrently
from shelfrank.schema import Table
from shelfrank.sources.deliveries import files_of, parse_lines, valid_lines
from shelfrank.storage.scratch import materialize
from shelfrank.storage.versioned import AppendTable


class IngestionLedger:
    """Tracks ingested files in `ledger` and their invalid lines in `quarantine`, under one folder.

    Load versions start at 1. A load is committed once its files are in the ledger, which is written
    last. An interrupted load is retried with the same version, overwriting its partial output.
    Only one process may load into a folder at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[Table],
        skip_resent: bool = False,
    ) -> None:
        """If `skip_resent` is set, deduplicate files by name and content, keeping the first."""
        self._spark = spark
        self._tables = tables
        self._skip_resent = skip_resent
        self.ledger = AppendTable(
            spark, f"{folder}/ledger", "file_id bigint, file_name string, digest string"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "file_id bigint, file_name string, line_no int, reason string, line string",
        )

    def load(
        self, deliveries: DataFrame, write_batch: Callable[[int, DataFrame], None]
    ) -> None:
        """Call `write_batch` with the load version and the valid lines of the new files, if any."""
        committed_versions = self.ledger.versions()
        version = max(committed_versions, default=0) + 1
        files = files_of(deliveries, self._tables)
        new_entries = materialize(
            self._new_entries(files, self.ledger.read(committed_versions))
        )
        if new_entries.isEmpty():
            return

        parsed = parse_lines(
            files.join(new_entries, "file_id", "left_semi"), self._tables
        )
        lines = materialize(
            parsed.withColumn("line", F.expr("nvl2(fault, line, NULL)"))
        )
        invalid_lines = lines.filter("fault IS NOT NULL").withColumnRenamed(
            "fault", "reason"
        )
        run_concurrently(
            self._spark,
            lambda: write_batch(version, valid_lines(lines)),
            lambda: self.quarantine.write(version, invalid_lines),
        )
        self.ledger.write(version, new_entries)

    def _new_entries(self, files: DataFrame, ledger: DataFrame) -> DataFrame:
        files = files.join(ledger, "file_id", "left_anti")
        if not self._skip_resent:
            return files.selectExpr("file_id", "file_name", "string(NULL) AS digest")
        first_file_id = F.min_by("file_id", F.struct("delivered_at", "file_id")).alias(
            "file_id"
        )
        unique_files = files.groupBy(
            "file_name", F.sha2("content", 256).alias("digest")
        ).agg(first_file_id)
        return unique_files.join(ledger, ["file_name", "digest"], "left_anti")
