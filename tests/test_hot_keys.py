"""Tests for correctness and partition balance when synthetic bot traffic makes one item a hot key."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfrank.plans import sql, statistics
from shelfrank.schema import CLICKS
from tests.odd_log import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql, collect_rows

ROBOT_SESSION, ROBOT_SEARCH, HOT_ITEM = 77, 777, 3


@pytest.fixture(scope="module")
def robot_dir(tmp_path_factory) -> str:
    tables = make_edge_case_tables()
    tables["search_queries"] += [
        (ROBOT_SEARCH, ROBOT_SESSION, 1, None, "hat", "1,3,2", False)
    ]
    tables["search_clicks"] += [(ROBOT_SEARCH, n // 2, HOT_ITEM) for n in range(25)]
    tables["item_views"] += [
        (ROBOT_SESSION, n, HOT_ITEM, n % 70, None) for n in range(120)
    ]
    tables["purchases"] += [
        (ROBOT_SESSION, 1, n % 15, None, 1, HOT_ITEM) for n in range(20)
    ]
    return write_tables(tmp_path_factory.mktemp("robot"), tables)


def test_skewed_impression_fan_out_is_spread_across_partitions(spark, robot_dir):
    fan_out_df = statistics.impressions_fan_out(spark, robot_dir)
    assert_matches_sql(fan_out_df, robot_dir, sql.load_statement("impressions_fan_out"))
    sizes = [
        size
        for _, size in collect_rows(fan_out_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) > 25 * 120 * 20 and max(sizes) < sum(sizes) / 2
