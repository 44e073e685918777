"""Versioned Parquet tables that let a job restart safely after failing at any point.

Each version is a folder that becomes visible only once Spark writes its `_SUCCESS` marker. A job
uses its batch number as the version, so writes are idempotent: retrying a batch overwrites the
same version. Earlier versions are never modified, so the table stays readable throughout.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.joins import union_all
from shelfrank.sources.literal import literal_table
from shelfrank.storage.files import (
    list_committed_folders,
    read_text_file,
    write_text_file,
)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, read as the union of its committed versions."""

    spark: SparkSession
    path: str
    ddl: str
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).names

    def versions(self, before: int | None = None) -> list[int]:
        folder_names = list_committed_folders(self.spark, self.path)
        committed_versions = [
            int(name.removeprefix("version=")) for name in folder_names
        ]
        return [
            version
            for version in committed_versions
            if before is None or version < before
        ]

    def write(self, version: int, df: DataFrame) -> None:
        writer = df.to(StructType.fromDDL(self.ddl)).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self.folder(version), partitionBy=self.partition_by)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        versions = self.versions() if versions is None else versions
        if not versions:
            return literal_table(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*map(self.folder, versions))

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version:08d}"


class KeyedTable:
    """A merge-on-read table that keeps the latest row for each key.

    An upsert writes only the changed rows, and reads merge them into the latest full snapshot.
    After `max_changes` such versions, the next upsert writes a new snapshot. Versions older than
    the last two snapshots are never read again and can be expired by a storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        self.keys = list(keys)
        self._max_changes = max_changes
        self._snapshots = AppendTable(spark, f"{path}/snapshots", ddl)
        self._changes = AppendTable(spark, f"{path}/changes", ddl)

    def initialize(self, df: DataFrame) -> None:
        """Write `df` as version 0, unless the table already exists."""
        if not self._snapshots.versions():
            self._snapshots.write(0, df)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert or replace the rows in `df`, whose keys must be unique and non-null."""
        snapshot_versions, change_versions = self._current_versions(before=version)
        if not snapshot_versions:
            self._snapshots.write(version, df)
        elif len(change_versions) < self._max_changes:
            self._changes.write(version, df)
        else:
            self._snapshots.write(
                version, self._latest([self.read(before=version), df])
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        snapshot_versions, change_versions = self._current_versions(before)
        snapshot_df = self._snapshots.read(snapshot_versions)
        if not change_versions:
            return snapshot_df
        changes_df = self._latest(
            [self._changes.read([version]) for version in change_versions]
        )
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.unionByName(changes_df).select(*snapshot_df.columns)

    def _current_versions(self, before: int | None) -> tuple[list[int], list[int]]:
        last_snapshot = self._snapshots.versions(before)[-1:]
        return last_snapshot, [
            v for v in self._changes.versions(before) if [v] > last_snapshot
        ]

    def _latest(self, oldest_first: Sequence[DataFrame]) -> DataFrame:
        if len(oldest_first) == 1:
            return oldest_first[0]
        columns = self._snapshots.columns
        layers = [
            df.selectExpr(*columns, f"{i} AS _layer")
            for i, df in enumerate(oldest_first)
        ]
        latest_row = F.max_by(F.struct(*columns), "_layer").alias("row")
        return union_all(layers).groupBy(*self.keys).agg(latest_row).select("row.*")


class SumTable:
    """A table of running sums of `sum_columns` per key, where each version appends its deltas.

    Each write also compacts the most recent runs into the new one, as long as each is at most twice
    the size accumulated so far. A small update therefore never rewrites a large table, and reads
    aggregate only a few runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, *sum_columns: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._totals = sum_columns
        self._runs = AppendTable(spark, f"{path}/runs", ddl)

    def add(self, version: int, df: DataFrame) -> None:
        """Add the values in `df` to the per-key totals. Note that `df` is evaluated twice."""
        runs = self._live_runs(before=version)
        size = df.count()
        versions_to_merge = []
        while runs and runs[-1][1] <= 2 * size:
            run_version, run_size = runs.pop()
            versions_to_merge.append(run_version)
            size += run_size
        write_text_file(
            self._spark, self._note_path(version), json.dumps([*runs, [version, size]])
        )
        self._runs.write(
            version, self._summed(self._runs.read(versions_to_merge).unionByName(df))
        )

    def read(self) -> DataFrame:
        return self._summed(
            self._runs.read([version for version, _ in self._live_runs()])
        )

    def _live_runs(self, before: int | None = None) -> list[list[int]]:
        """Return `[version, input row count]` for each active run, oldest first."""
        versions = self._runs.versions(before)
        return (
            json.loads(read_text_file(self._spark, self._note_path(versions[-1])))
            if versions
            else []
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        keys = df.drop(*self._totals).columns
        return df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in self._totals)
        )

    def _note_path(self, version: int) -> str:
        return f"{self._path}/live/{version:08d}"
