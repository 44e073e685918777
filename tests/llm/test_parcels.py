"""Test that the packed shuffle delivers records intact with bounded fan-out per sender."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.support.arrays import mix64
from shelfrank.llm.support.parcels import (
    SHUFFLE_BLOCK_DDL,
    PackedShuffle,
    pack_numbers,
    unpack,
    unpack_numbers,
)
from shelfrank.llm.support.totals import KeyTotals
from shelfrank.sources.literal import literal_table
from tests.support import collect_rows


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)), min_size=1
    )
)
def test_unpacks_chunks_with_mixed_integer_widths(chunks):
    packed = [
        pack_numbers([np.array(chunk, np.int64), np.zeros(len(chunk))])[0]
        for chunk in chunks
    ]
    values, zeros = unpack_numbers(*packed)
    assert (
        values.tolist() == [value for chunk in chunks for value in chunk]
        and not zeros.any()
    )


def test_routes_records_to_all_targets_with_bounded_fan_out(spark):
    shuffle = PackedShuffle(1000, fan_out=10)
    targets = np.arange(3000) % 1000
    texts = pa.array([b"x" * (n % 7) for n in range(3000)])
    blocks = list(zip(*shuffle.pack(5, targets, [np.arange(3000)], texts)))
    assert len(blocks) <= 10
    delivered = shuffle.deliver(
        literal_table(spark, blocks, SHUFFLE_BLOCK_DDL)
    ).toArrow()
    assert sorted(delivered["route"].to_pylist()) == list(range(1000))
    for index, route in enumerate(delivered["route"].to_pylist()):
        (record_ids,), received_texts = unpack(delivered.slice(index, 1))
        assert record_ids.tolist() == [route, route + 1000, route + 2000]
        assert received_texts.to_pylist() == [b"x" * (n % 7) for n in record_ids]


@pytest.mark.parametrize("fan_out", [3, 100])
def test_each_shard_receives_global_totals_for_its_keys(spark, fan_out):
    totals = KeyTotals(9, 5, fan_out)
    shards = {
        n << 32: np.sort(mix64(np.arange(0, 200, n, dtype=np.uint64)))
        for n in range(1, 10)
    }
    shards[77] = np.zeros(0, np.uint64)
    expected = Counter(key for keys in shards.values() for key in keys.tolist())
    reports = (
        totals.report(n, keys, np.full(len(keys), 2**40)) for n, keys in shards.items()
    )
    rows = [row for report in reports for row in zip(*report)]
    responses = dict(
        collect_rows(totals.answers(literal_table(spark, rows, SHUFFLE_BLOCK_DDL)))
    )
    assert responses.keys() == shards.keys() - {77}
    for shard_id, packed in responses.items():
        (sums,) = unpack_numbers(packed)
        assert sums.tolist() == [
            expected[key] << 40 for key in shards[shard_id].tolist()
        ]
