"""Learning-to-rank datasets from e-commerce search logs, built on Apache Spark."""

from shelfrank.features.matrix import build_features
from shelfrank.schema import FEATURES, InputError, SearchLog
from shelfrank.session import build_session
from shelfrank.sources.delimited import read_log
from shelfrank.sources.parquet import ParquetTables

__all__ = [
    "FEATURES",
    "InputError",
    "ParquetTables",
    "SearchLog",
    "build_features",
    "build_session",
    "read_log",
]
