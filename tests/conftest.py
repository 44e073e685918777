import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelfrank import build_session
from shelfrank.storage.versioned import AppendTable
from tests.odd_log import make_edge_case_tables, write_tables
from tests.support import TABLE_NAMES, assert_scalable_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable auto-broadcast and partition coalescing to plan small tables like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )


@pytest.fixture
def checked_writes(monkeypatch):
    """Assert that every Parquet write has a scalable query plan, including intermediate writes."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that simulates a crash during a write to a versioned table.

    The failure is injected at the `nth` write to a path containing `table`. That version is left
    without its `_SUCCESS` marker or, if `finished` is set, the crash occurs just after the commit.
    """

    @contextmanager
    def inject_failure(table: str, nth: int = 1, finished: bool = False):
        original_write = AppendTable.write
        write_counter = itertools.count(1)

        def write_and_fail(self, version, df):
            original_write(self, version, df)
            if table in self.path and next(write_counter) == nth:
                if not finished:
                    Path(self.path, f"version={version:08d}", "_SUCCESS").unlink()
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(AppendTable, "write", write_and_fail)
            yield

    return inject_failure


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_NAMES, [])
    )
