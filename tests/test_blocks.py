"""Test row packing, which keeps blocks of fact rows together for dimension joins."""

import pytest
from shelfrank.operators.expand import pack_rows, unpack_rows
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_pack_round_trip_preserves_nulls_and_duplicates(spark):
    df = spark.range(60).selectExpr(
        "nullif(id % 4, 3) AS list",
        "nullif(id % 5, 0) AS item",
        "nullif(id % 3, 1) AS label",
    )
    df = df.union(df)
    packed = pack_rows(df, ["item", "label"])
    assert packed.count() == 4
    assert_same_rows(
        unpack_rows(packed, ["item", "label"]).select(*df.columns), collect_rows(df)
    )
