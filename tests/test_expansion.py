"""Test that result lists are exploded in parallel and impressions avoid unnecessary shuffles."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.features import attribution, impressions, products
from shelfrank.schema import SEARCHES, VIEWS
from shelfrank.sources.parquet import ParquetTables
from tests.support import assert_same_rows, physical_plan, collect_rows, make_table

IMPRESSION_KEYS = ["query_id", "position", "item_id"]


def partition_row_fractions(df: DataFrame) -> list[float]:
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return [size / sum(sizes) for size in sizes]


@pytest.mark.parametrize(
    "expand",
    [
        lambda tables: impressions.explode_results(tables.searches),
        lambda tables: products.get_shown_products(tables.searches, tables.products),
        lambda tables: attribution.prefilter_impressions(tables.searches, tables.views),
        lambda tables: attribution.build_impressions_with_clicks(
            tables.searches, tables.clicks
        ),
    ],
)
def test_skewed_input_is_exploded_across_partitions(spark, large_dir, expand):
    tables = ParquetTables(spark, large_dir)
    assert max(partition_row_fractions(tables.searches)) > 0.7
    assert max(partition_row_fractions(expand(tables))) < 0.35


def test_click_join_shuffles_result_lists_once(spark, like_a_cluster, small_dir):
    tables = ParquetTables(spark, small_dir)
    plan = physical_plan(
        attribution.build_impressions_with_clicks(tables.searches, tables.clicks)
    )
    assert plan.count("REPARTITION_BY_COL") == 1
    # The other two exchanges aggregate the clicks and join them to their searches.
    assert plan.count("Exchange hashpartitioning") == 3


def test_price_scaling_plan_has_no_join_or_shuffle(spark, like_a_cluster, small_dir):
    tables = ParquetTables(spark, small_dir)
    plan = physical_plan(
        products.build_scaled_product_features(tables.searches, tables.products)
    )
    assert "Exchange" not in plan and "Join" not in plan


def test_signature_prefilter_drops_most_impressions_without_false_negatives(
    spark, medium_dir
):
    tables = ParquetTables(spark, medium_dir)
    shown = impressions.explode_results(tables.searches)
    viewed = attribution.with_session_events(shown, tables.views).filter("viewed")
    matched = attribution.find_impressions_with_event(tables.searches, tables.views)
    assert matched.columns == shown.columns
    assert_same_rows(matched, collect_rows(viewed.select(*shown.columns)))
    assert (
        attribution.prefilter_impressions(tables.searches, tables.views).count()
        < shown.count() / 3
    )


def test_matches_exactly_with_saturated_signature_and_null_session(
    spark, like_a_cluster
):
    result_lists = [(1, 7, "5,1000,5,6"), (2, None, "5,9"), (3, 8, "5")]
    searches = make_table(
        spark,
        SEARCHES,
        [(n, s, 1, None, "a", ids, False) for n, s, ids in result_lists],
    )
    bot_views = [(7, None, item, 0, None) for item in range(900)]
    views = make_table(spark, VIEWS, [*bot_views, *bot_views, (None, None, 9, 0, None)])
    matched = attribution.find_impressions_with_event(searches, views).select(
        *IMPRESSION_KEYS
    )
    assert_same_rows(matched, [(1, 0, 5), (1, 2, 5), (1, 3, 6), (2, 1, 9)])
