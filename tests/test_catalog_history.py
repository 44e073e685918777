"""Test catalogue versioning and point-in-time joins on the search date."""

import random
from datetime import date, datetime

import pytest

from shelfrank.features import catalog_history, products
from shelfrank.operators.joins import as_of_join
from shelfrank.schema import PRODUCTS, SEARCHES
from shelfrank.sources.literal import literal_table
from shelfrank.sources.parquet import ParquetTables
from tests.support import assert_same_rows, physical_plan, collect_rows, make_table

LINES_DDL = f"{PRODUCTS.ddl}, delivered_at timestamp_ntz, file_id bigint, line_no int"


def april(day: int | None) -> date | None:
    return date(2024, 4, day) if day else None


@pytest.fixture
def versions(spark):
    snapshot = make_table(
        spark, PRODUCTS, [(1, 4.0, "red,hat"), (2, 2.0, "hat"), (4, None, None)]
    )
    updates = [(1, 9.0, "red,hat", 1), (1, 8.0, "red,hat", 1), (1, 8.0, "red,hat", 2)]
    updates += [(2, 2.0, "cap", 3), (3, 1.0, "hat", 2), (4, float("nan"), None, 1)]
    lines = [
        (*row, datetime(2024, 4, day, 23), 1, n)
        for n, (*row, day) in enumerate(updates)
    ]
    return catalog_history.build_product_versions(
        snapshot, literal_table(spark, lines, LINES_DDL)
    )


@pytest.fixture
def searches(spark):
    rows = [(day, 1, 1, april(day), "hat", "1,2,3,1", False) for day in (0, 1, 2, 4)]
    return make_table(spark, SEARCHES, rows)


@pytest.mark.parametrize("page_size", [1, 3, 16])
def test_as_of_join_selects_latest_version_on_or_before_fact_date(
    spark, like_a_cluster, page_size
):
    rng, keys = random.Random(0), [None, 1, 2, 3]
    start_days = {key: rng.sample(range(12), 4) for key in keys}
    facts = [(rng.choice([*keys, 1, 1, 9]), rng.randrange(12)) for _ in range(300)]
    versions = [(key, april(day), day) for key in keys for day in start_days[key]]
    joined = as_of_join(
        literal_table(
            spark, [(key, april(day)) for key, day in facts], "key int, day date"
        ),
        literal_table(spark, versions, "key int, since date, value int"),
        keys=["key"],
        day="day",
        since="since",
        page_size=page_size,
    )
    expected = []
    for key, day in facts:
        latest = max(
            (start for start in start_days.get(key, []) if start <= day), default=None
        )
        expected.append((key, april(day), april(latest), latest))
    assert_same_rows(joined, expected)


def test_as_of_join_explodes_result_lists_once(searches, versions):
    plan = physical_plan(catalog_history.join_products_as_of_search(searches, versions))
    assert plan.count("Generate") == 1


def test_new_version_starts_day_after_change(versions):
    assert_same_rows(
        versions,
        [
            (1, None, april(2), 4.0, "red,hat"),
            (1, april(2), None, 8.0, "red,hat"),
            (2, None, april(4), 2.0, "hat"),
            (2, april(4), None, 2.0, "cap"),
            (3, april(3), None, 1.0, "hat"),
            (4, None, None, None, None),
        ],
    )


def test_features_do_not_leak_future_changes(searches, versions):
    features = catalog_history.build_point_in_time_product_features(searches, versions)
    assert_same_rows(
        features.filter("item_id = 2").select("query_id", "jaccard", "relative_price"),
        [(0, 1.0, 0.5), (1, 1.0, 0.5), (2, 1.0, 0.75), (4, 0.0, 0.75)],
    )
    assert collect_rows(
        features.filter("item_id = 3 AND listed").select("query_id")
    ) == [(4,)]


def test_drift_is_zero_after_last_change(searches, versions):
    assert_same_rows(
        catalog_history.compute_catalog_drift(searches, versions),
        [
            ("undated", 3, 1, 1, 1, 2, 0.125),
            ("2024-04-01", 3, 1, 1, 1, 2, 0.125),
            ("2024-04-02", 3, 1, 0, 1, 1, 0.0),
            ("2024-04-04", 3, 0, 0, 0, 0, 0.0),
        ],
    )


def test_point_in_time_features_match_snapshot_without_deliveries(spark, odd_dir):
    log = ParquetTables(spark, odd_dir).log
    versions = catalog_history.build_product_versions(
        log.products, literal_table(spark, [], LINES_DDL)
    )
    expected = products.get_shown_products(log.searches, log.products)
    actual = catalog_history.build_point_in_time_product_features(
        log.searches, versions
    )
    assert_same_rows(actual.select(*expected.columns), collect_rows(expected))
