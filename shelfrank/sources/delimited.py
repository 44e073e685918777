"""Read and write the shop's log export: a directory of seven delimited files with headers.

Each file may also be a directory of part files with identical headers. Quoting follows RFC 4180.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfrank.operators.concurrent import run_concurrently
from shelfrank.schema import MISSING, TABLES, Field, InputError, SearchLog, Table
from shelfrank.storage.files import exists
from shelfrank.storage.scratch import materialize


def read_log(
    spark: SparkSession, input_dir: str, line_breaks: bool | None = None
) -> SearchLog:
    """Read the seven files in `input_dir` with `read_table`, parsing once into scratch tables."""
    paths = {table: f"{input_dir}/{table.file_name}" for table in TABLES}
    missing_files = [
        table.file_name for table, path in paths.items() if not exists(spark, path)
    ]
    if missing_files:
        raise InputError(
            f"{input_dir} lacks the input files: {', '.join(missing_files)}"
        )
    # Validate all headers before parsing any file.
    readers = (
        partial(read_table, spark, *entry, line_breaks) for entry in paths.items()
    )
    tables = run_concurrently(spark, *readers)
    return SearchLog(
        *run_concurrently(spark, *(partial(materialize, table) for table in tables))
    )


def read_table(
    spark: SparkSession, table: Table, path: str, line_breaks: bool | None = None
) -> DataFrame:
    """Read one file with the table's schema, matching columns by header name and ignoring extras.

    Empty and NA fields are read as null. A missing column, a malformed value or a null in a
    required column fails the job.

    `line_breaks` indicates whether quoted fields contain newlines, which makes the file
    non-splittable. If it is None, the file is scanned once to detect them.
    """
    header = spark.read.csv(path, **_csv_options(table)).columns
    missing_columns = [
        field.header for field in table.fields if field.header not in header
    ]
    if missing_columns:
        raise InputError(
            f"{path} must have exactly one column for each of: {', '.join(missing_columns)}"
        )

    if line_breaks is None:
        line_breaks = _has_quoted_line_break(spark, path, table.separator)
    # Spark applies a schema by position, so read all columns as strings and then cast by name.
    raw_df = spark.read.csv(
        path,
        schema=StructType([StructField(name, StringType()) for name in header]),
        nullValue=MISSING,
        emptyValue=MISSING,
        multiLine=line_breaks,
        enforceSchema=False,
        mode="FAILFAST",
        **_csv_options(table),
    )
    return raw_df.select(
        *(_cast_field(field, field in table.required, path) for field in table.fields)
    )


def write_table(
    df: DataFrame, table: Table, output_dir: str, compress: bool = False
) -> None:
    """Write `df` as the table's part files under `output_dir`, overwriting its previous export.

    If `compress` is set, the part files are gzipped; `read_table` reads them transparently.
    """

    def format_field(field: Field) -> Column:
        value = F.col(field.name)
        return F.upper(value.cast("string")) if field.type == "boolean" else value

    export_df = df.select(
        *(format_field(field).alias(field.header) for field in table.fields)
    )
    path = f"{output_dir}/{table.file_name}"
    codec = "gzip" if compress else None
    export_df.write.csv(
        path, mode="overwrite", compression=codec, **_csv_options(table)
    )


def _cast_field(field: Field, required: bool, path: str) -> Column:
    raw_value = F.col(f"`{field.header}`")
    error_prefix = F.lit(f"{path}: {field.header} must be a {field.type}, not ")
    value = F.coalesce(
        raw_value.try_cast(field.type),
        # Some tools write integers as floats (e.g. 7.0) in columns with missing values.
        F.regexp_replace(raw_value, r"\.0+\z", "").try_cast(field.type),
        F.raise_error(F.concat(error_prefix, F.coalesce(raw_value, F.lit("missing")))),
    )
    return (value if required else F.when(raw_value.isNotNull(), value)).alias(
        field.name
    )


def _csv_options(table: Table) -> dict:
    return {
        "sep": table.separator,
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def _has_quoted_line_break(spark: SparkSession, path: str, separator: str) -> bool:
    """Return whether any line ends inside a quoted field (a field that starts with a quote)."""
    open_quote_pattern = '"(?:[^"]|"")*+'
    complete_field_pattern = (
        f'(?:{open_quote_pattern}"|(?!"))[^{separator}]*+{separator}'
    )
    has_unclosed_quote = F.col("value").rlike(
        rf"\A(?:{complete_field_pattern})*+{open_quote_pattern}\z"
    )
    return (
        not spark.read.text(path)
        .filter(F.col("value").contains('"') & has_unclosed_quote)
        .isEmpty()
    )
