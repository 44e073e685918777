"""Tests for loads and merges: quarantine, failure recovery, idempotency and out-of-order files."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfrank import ParquetTables
from shelfrank.cli import main
from shelfrank.ingest.daily_store import DailyImpressionStore
from shelfrank.ingest.intake import IngestionLedger
from shelfrank.ingest.merges import merge_products
from shelfrank.ingest.rank_state import ItemRankState
from shelfrank.plans import ingestion, sql
from shelfrank.schema import PRODUCTS, SEARCHES, TABLES
from tests.odd_log import make_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)


def file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    "job, file_name",
    [
        (ingestion.load_search_files, "train-queries.csv"),
        (ingestion.merge_corrected_searches, "train-queries.csv"),
        (ingestion.upsert_product_catalog, "products.csv"),
        (ingestion.merge_product_categories, "product-categories.csv"),
        (ingestion.upsert_query_quality, "ndcg_test.csv"),
    ],
)
def test_ingestion_handles_out_of_order_files_failure_and_rerun(
    spark, stopping, odd_dir, tmp_path, job, file_name
):
    tables = make_edge_case_tables()
    store_dir = tmp_path / "store"
    tables["delivered_files"] = [
        file for file in tables["delivered_files"] if file[2].hour == 1
    ]
    job(spark, write_tables(tmp_path / "some", tables), str(store_dir))
    with stopping("ledger"):
        job(spark, odd_dir, str(store_dir))
    job(spark, odd_dir, str(store_dir))

    mtimes_before = file_mtimes(store_dir)
    assert_matches_sql(
        job(spark, odd_dir, str(store_dir)), odd_dir, sql.load_statement(job.__name__)
    )
    assert file_mtimes(store_dir) == mtimes_before

    invalid_sql = f"""
        SELECT file_id, line_no, fault AS reason FROM ({sql.load_statement("delivered_lines")})
        WHERE file_name = '{file_name}' AND fault IS NOT NULL
    """
    quarantine_df = IngestionLedger(spark, str(store_dir), []).quarantine.read()
    assert_matches_sql(
        quarantine_df.select("file_id", "line_no", "reason"), odd_dir, invalid_sql
    )


def test_redelivered_file_is_skipped_in_later_load(spark, stopping, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    store_dir = str(tmp_path / "store")
    tables["delivered_files"] = [
        file for file in tables["delivered_files"] if file[2].hour == 0
    ]
    ingestion.load_event_files(
        spark, write_tables(tmp_path / "early", tables), store_dir
    )
    with stopping("item_views"):
        ingestion.load_event_files(spark, odd_dir, store_dir)
    loaded_df = ingestion.load_event_files(spark, odd_dir, store_dir)
    assert_matches_sql(loaded_df, odd_dir, sql.load_statement("load_event_files"))


def test_catalog_is_readable_after_interrupted_merge(
    spark, stopping, odd_dir, tmp_path
):
    tables = ParquetTables(spark, odd_dir)
    with stopping("changes"):
        merge_products(tables.products, tables.deliveries, str(tmp_path))
    catalog_df = merge_products(
        tables.products, tables.deliveries.filter("false"), str(tmp_path)
    )
    assert_same_rows(
        catalog_df.select(*PRODUCTS.columns), collect_rows(tables.products)
    )


def test_rebuild_overwrites_only_requested_partitions(spark, odd_dir, tmp_path):
    def read_logs(data_dir: str):
        tables = ParquetTables(spark, data_dir)
        return tables.searches, tables.clicks, tables.views, tables.purchases

    store = DailyImpressionStore(spark, str(tmp_path / "store"))
    store.build(*read_logs(odd_dir))
    mtimes_before = file_mtimes(Path(store.path, "event_day=2024-01-08"))

    # Delete one day's searches and add two late arrivals: one for a new day, one with a null date.
    tables = make_edge_case_tables()
    searches = [
        search for search in tables["search_queries"] if search[3] != date(2024, 1, 2)
    ]
    late = [
        (900, 1, 0, date(2024, 5, 5), "hat", "1,2", False),
        (901, 1, 0, None, "hat", "3", True),
    ]
    changed_dir = write_tables(
        tmp_path / "changed", {**tables, "search_queries": searches + late}
    )
    days = ["2024-01-02", "2024-05-05", "undated", "1999-01-01"]
    main(["run", "daily_impression_store", changed_dir, store.folder, "--days", *days])

    assert_matches_sql(
        store.summary(), changed_dir, sql.load_statement("daily_impression_store")
    )
    assert (
        mtimes_before
        and file_mtimes(Path(store.path, "event_day=2024-01-08")) == mtimes_before
    )


@pytest.mark.parametrize(
    "days", [[], ["2024-01-02", "2024-01-08"]], ids=["build", "rebuild"]
)
def test_failed_write_preserves_existing_partitions(
    spark, monkeypatch, odd_dir, tmp_path, days
):
    store = DailyImpressionStore(spark, str(tmp_path))
    ingestion.daily_impression_store(spark, odd_dir, store.folder)
    mtimes_before = file_mtimes(Path(store.path))
    partition_by = DataFrameWriter.partitionBy

    def failing_partition_by(writer, *columns):
        error_expr = F.expr(
            "if(event_day = '2024-01-08', raise_error('stopped'), relevance)"
        )
        return partition_by(
            writer._df.withColumn("relevance", error_expr).write, *columns
        )

    monkeypatch.setattr(DataFrameWriter, "partitionBy", failing_partition_by)
    with pytest.raises(Exception, match="stopped"):
        ingestion.daily_impression_store(spark, odd_dir, store.folder, days)
    assert mtimes_before.items() <= file_mtimes(Path(store.path)).items()
    assert_matches_sql(
        store.summary(), odd_dir, sql.load_statement("daily_impression_store")
    )


def test_rank_state_handles_added_and_removed_searches(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    state_dir = tmp_path / "state"
    early_searches = [
        search
        for search in tables["search_queries"]
        if not search[3] or search[3] < date(2024, 1, 5)
    ]
    early_dir = write_tables(
        tmp_path / "early", {**tables, "search_queries": early_searches}
    )
    ingestion.incremental_item_rank_stats(spark, early_dir, str(state_dir))
    december_mtimes = file_mtimes(state_dir / "history" / "version=00000001")
    for data_dir in (odd_dir, early_dir):
        history_df = ingestion.incremental_item_rank_stats(
            spark, data_dir, str(state_dir)
        )
        assert_matches_sql(
            history_df, data_dir, sql.load_statement("incremental_item_rank_stats")
        )
    assert (
        december_mtimes
        and file_mtimes(state_dir / "history" / "version=00000001") == december_mtimes
    )


def tables_after_deliveries(data_dir: str) -> dict[str, list[tuple]]:
    """Return the edge-case tables with all valid delivered lines applied in delivery order."""
    tables = make_edge_case_tables()
    for table in TABLES:
        is_event_log = "timeframe" in table.columns
        first_delivery_filter = f"file_id IN (SELECT file_id FROM ({sql.load_statement('load_event_files')}))"
        valid_sql = f"""
            SELECT {", ".join(table.columns)} FROM ({sql.load_statement("delivered_lines")})
            WHERE file_name = '{table.file_name}' AND fault IS NULL
              AND {first_delivery_filter if is_event_log else True}
            ORDER BY delivered_at, file_id, line_no
        """
        stored_rows, delivered_rows = (
            tables[table.name],
            run_sql(data_dir, valid_sql).fetchall(),
        )
        if is_event_log:
            stored_rows += delivered_rows
        elif "category_id" in table.columns:
            stored_rows += set(delivered_rows) - set(stored_rows)
        else:
            stored_rows[:] = {
                row[0]: row for row in stored_rows + delivered_rows
            }.values()
    return tables


def test_rank_state_resumes_at_first_unapplied_batch(
    spark, stopping, odd_dir, tmp_path
):
    searches_df = ParquetTables(spark, odd_dir).searches
    state = ItemRankState(spark, str(tmp_path))
    with stopping("history", nth=3):
        state.apply_months(searches_df)
    assert state.applied_batches() == ["undated", "2023-12"]

    state.apply_months(searches_df)
    mtimes_before = file_mtimes(tmp_path)
    state.apply_months(searches_df)
    assert file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(
        state.history(), odd_dir, sql.load_statement("incremental_item_rank_stats")
    )
