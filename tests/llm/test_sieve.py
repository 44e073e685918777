"""Test the frequent-key filter against exact counts: no false negatives and few false positives."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from shelfrank.llm.support.arrays import mix64
from shelfrank.llm.support.parcels import FAN_OUT, SHUFFLE_BLOCK_DDL
from shelfrank.llm.support.sieve import Sieve
from shelfrank.sources.literal import literal_table


@pytest.mark.parametrize("fan_out", [3, 100])
def test_frequent_keys_pass_regardless_of_shard_distribution(spark, fan_out):
    rng = np.random.default_rng(0)
    shared_keys = [10**9]
    single_shard_keys = [10**9 + 1] * 20
    raw_keys = [[*rng.zipf(1.1, 2000), *shared_keys] for _ in range(20)] + [
        single_shard_keys,
        [],
    ]
    shards = {
        n << 32: mix64(np.array(keys, np.uint64)) for n, keys in enumerate(raw_keys)
    }
    totals = Counter(np.concatenate(list(shards.values())).tolist())
    sieve = Sieve.sized(len(shards), totals.total(), 20, fan_out)
    reports = [row for n, keys in shards.items() for row in zip(*sieve.report(n, keys))]
    responses = sieve.answers(
        literal_table(spark, reports, SHUFFLE_BLOCK_DDL)
    ).toArrow()
    for shard_id, keys in shards.items():
        response = sieve.opened(responses.filter(pc.field("route") == shard_id))
        candidates = set(keys[sieve.passing(response, keys)].tolist())
        frequent = {key for key in keys.tolist() if totals[key] >= 20}
        assert frequent <= candidates and len(candidates - frequent) <= len(keys) / 50


def test_report_uses_under_two_bytes_per_key_with_1000_shards():
    keys = mix64(np.arange(1_000_000, dtype=np.uint64))
    _, _, payloads, _ = Sieve.sized(1000, 1000 * len(keys), 30, FAN_OUT).report(
        7 << 32, keys
    )
    assert sum(map(len, payloads)) < 2 * len(keys)
