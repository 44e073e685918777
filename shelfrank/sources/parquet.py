"""Read tables stored as `<table name>.parquet`, each a single file or a directory of files."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank import schema
from shelfrank.schema import SearchLog, Table
from shelfrank.storage.files import is_file

DELIVERIES_DDL = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, content string"
)

_BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class ParquetTables:
    """Reads tables on demand using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def stream(
        self, table: Table, max_bytes_per_batch: int = _BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a file stream, splitting a backlog into size-limited micro-batches."""
        return self._stream(table.name, table.ddl, max_bytes_per_batch)

    def stream_deliveries(self, max_bytes_per_batch: int = _BATCH_BYTES) -> DataFrame:
        return self._stream("delivered_files", DELIVERIES_DDL, max_bytes_per_batch)

    def _stream(self, name: str, ddl: str, max_bytes_per_batch: int) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if is_file(self.spark, path):
            # The file stream source accepts a directory or glob, but not a plain single-file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(ddl)
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)

    @property
    def searches(self) -> DataFrame:
        return self.read(schema.SEARCHES)

    @property
    def clicks(self) -> DataFrame:
        return self.read(schema.CLICKS)

    @property
    def withheld_clicks(self) -> DataFrame:
        """Held-out clicks for test searches, used only for ranking evaluation."""
        return self.read(replace(schema.CLICKS, name="withheld_clicks"))

    @property
    def views(self) -> DataFrame:
        return self.read(schema.VIEWS)

    @property
    def purchases(self) -> DataFrame:
        return self.read(schema.PURCHASES)

    @property
    def products(self) -> DataFrame:
        return self.read(schema.PRODUCTS)

    @property
    def categories(self) -> DataFrame:
        return self.read(schema.CATEGORIES)

    @property
    def quality(self) -> DataFrame:
        return self.read(schema.QUALITY)

    @property
    def log(self) -> SearchLog:
        return SearchLog(*map(self.read, schema.TABLES))

    @property
    def deliveries(self) -> DataFrame:
        """Raw files that arrived after the stored logs, one row per file."""
        path = f"{self.folder}/delivered_files.parquet"
        return self.spark.read.schema(DELIVERIES_DDL).parquet(path)
