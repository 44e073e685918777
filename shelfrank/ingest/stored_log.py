"""All seven input tables, stored in one folder and updated incrementally from delivered files."""

from pyspark.sql import DataFrame

from shelfrank.ingest import merges
from shelfrank.ingest.loads import load_tables
from shelfrank.operators.concurrent import run_concurrently
from shelfrank.schema import (
    CATEGORIES,
    CLICKS,
    PURCHASES,
    TABLES,
    VIEWS,
    SearchLog,
    Table,
)
from shelfrank.storage.versioned import AppendTable


def refresh_log(initial: SearchLog, deliveries: DataFrame, folder: str) -> SearchLog:
    """Apply new files to the log in `folder`, initialized from `initial`, and return the result.

    Searches, products and scores are upserted from their latest line. Events are appended, skipping
    resent files, and category pairs are inserted if new. Each input type has its own ledger and
    quarantine, so an interrupted run can resume, and file order doesn't matter.
    """
    spark = deliveries.sparkSession

    def union_with_initial(
        table: Table, initial_rows: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        snapshot = AppendTable(spark, f"{folder}/initial/{table.name}", table.ddl)
        if not snapshot.versions():
            snapshot.write(0, initial_rows)
        return snapshot.read().unionByName(new_rows.select(*table.columns))

    def refresh_events() -> list[DataFrame]:
        logs = {
            CLICKS: initial.clicks,
            VIEWS: initial.views,
            PURCHASES: initial.purchases,
        }
        loaded = load_tables(
            deliveries, list(logs), f"{folder}/events", skip_resent=True
        )
        return [
            union_with_initial(table, df, loaded[table]) for table, df in logs.items()
        ]

    def refresh_categories() -> DataFrame:
        pairs = merges.merge_categories(
            initial.categories, deliveries, f"{folder}/categories"
        )
        return union_with_initial(
            CATEGORIES, initial.categories, pairs.filter("added_at IS NOT NULL")
        )

    searches, event_logs, *other_tables = run_concurrently(
        spark,
        lambda: merges.merge_searches(
            initial.searches, deliveries, f"{folder}/searches"
        ),
        refresh_events,
        lambda: merges.merge_products(
            initial.products, deliveries, f"{folder}/products"
        ),
        refresh_categories,
        lambda: merges.merge_quality(initial.quality, deliveries, f"{folder}/quality"),
    )
    tables = zip(TABLES, [searches, *event_logs, *other_tables], strict=True)
    return SearchLog(*(df.select(*table.columns) for table, df in tables))
