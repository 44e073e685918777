"""Tests for sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shelfrank.features import sketches
from shelfrank.plans import sql, statistics
from tests.support import collect_rows, run_sql

IMPRESSIONS_SQL = sql.load_statement("keyword_impressions")


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_within_tolerance(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that all counts are within 15% or 3, and at least 95% are within 5% or 1.

    Each row holds the key columns followed by a count.
    """
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert len(estimated) == len(exact) and estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 1) for error, count in errors) >= 0.95 * len(
        errors
    )
    assert all(estimate >= 1 for estimate in estimates.values())


def test_approx_unique_viewers(spark, data_dir):
    exact_sql = "SELECT item_id, count(*), count(DISTINCT [user_id]) FROM item_views GROUP BY ALL"
    estimated_df = statistics.approx_item_unique_viewers(spark, data_dir)
    assert_counts_within_tolerance(
        collect_rows(estimated_df), run_sql(data_dir, exact_sql).fetchall()
    )


def test_approx_unique_viewers_when_cardinality_exceeds_sketch_size(spark):
    views_df = spark.range(600_000).selectExpr(
        "id % 2 AS item_id", "nullif(id div 4, 0) AS user_id"
    )
    exact = [(0, 300_000, 150_000), (1, 300_000, 150_000)]
    assert_counts_within_tolerance(
        collect_rows(sketches.estimate_viewers(views_df)), exact
    )


def test_approx_category_reach(spark, data_dir):
    exact_sql = """
        SELECT category_id, period, count(DISTINCT session_id)
        FROM (SELECT *, unnest([strftime(event_date, '%Y-%m'), 'all']) AS period FROM item_views)
        JOIN product_categories USING (item_id)
        WHERE session_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
    """
    estimated_df = statistics.approx_category_reach(spark, data_dir)
    assert_counts_within_tolerance(
        collect_rows(estimated_df), run_sql(data_dir, exact_sql).fetchall()
    )


def test_approx_rank_quartiles(spark, data_dir):
    exact_sql = f"""
        SELECT item_id, list(rank_score ORDER BY rank_score) FROM ({IMPRESSIONS_SQL})
        WHERE is_test IS NOT TRUE AND rank_score IS NOT NULL GROUP BY ALL
    """
    scores_by_item = dict(run_sql(data_dir, exact_sql).fetchall())
    estimated = collect_rows(statistics.approx_item_rank_quartiles(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(
        (i, len(s)) for i, s in scores_by_item.items()
    )
    for item_id, count, *quartiles in estimated:
        assert quartiles == sorted(quartiles)
        scores = scores_by_item[item_id]
        tolerance = 0.01 * count + 1
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(scores, value) + 1
            max_rank = bisect_right(scores, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def assert_frequent(
    estimated: list[tuple], exact: list[tuple], share: float = 0.0005
) -> None:
    estimates, counts = (
        {row[:2]: row[2] for row in rows} for rows in (estimated, exact)
    )
    threshold = share * sum(counts.values())
    assert {
        pair for pair, count in counts.items() if count >= threshold
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert (
            counts[pair] >= threshold / 2
            and abs(estimate - counts[pair]) <= threshold / 2
        )


def test_approx_frequent_pairs(spark, data_dir):
    exact_sql = (
        f"SELECT search_tokens, item_id, count(*) FROM ({IMPRESSIONS_SQL}) GROUP BY ALL"
    )
    estimated_df = statistics.approx_frequent_term_items(spark, data_dir)
    assert_frequent(collect_rows(estimated_df), run_sql(data_dir, exact_sql).fetchall())


def test_approx_frequent_pairs_when_cardinality_exceeds_sketch_size(spark):
    # Every fourth impression is for one of 40 items, whose counts fall above and below the threshold.
    item_expr = "if(id % 4 = 0, bigint(sqrt(id div 4 % 1600)), 100 + id) AS item_id"
    impressions_df = spark.range(0, 128_000, 1, 70).selectExpr(
        "'a,b' AS search_tokens", item_expr
    )
    estimated = collect_rows(sketches.find_frequent_pairs(impressions_df, share=0.01))
    assert estimated
    exact = collect_rows(impressions_df.groupBy(*impressions_df.columns).count())
    assert_frequent(estimated, exact, share=0.01)
