"""Aggregate key counts across shards and return to each shard the totals for its own keys.

A shard reports each of its keys once, so even the most frequent key costs one record per shard.
Records are bucketed by key and summed, and each total is sent only to the shards that reported
that key. No table of keys is ever broadcast or collected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.support.arrays import concat_ranges, run_start_mask
from shelfrank.llm.support.batches import map_groups
from shelfrank.llm.support.parcels import (
    FAN_OUT,
    SHUFFLE_BLOCK_DDL,
    PackedShuffle,
    pack_numbers,
    unpack,
)


@dataclass(frozen=True)
class KeyTotals:
    """Sum counts by key across approximately `shards` shards, using `buckets` hash buckets.

    Keys must be uniformly distributed 64-bit hashes.
    """

    shards: int
    buckets: int
    fan_out: int = FAN_OUT

    def report(self, shard: int, keys: np.ndarray, *counts: np.ndarray) -> list:
        """Pack a shard's distinct, ascending keys and their counts into `SHUFFLE_BLOCK_DDL` columns."""
        bucket_ids = (keys >> 32) * np.uint64(self.buckets) >> 32
        positions = concat_ranges(0, np.unique_counts(bucket_ids).counts)
        return self._out.pack(
            shard, bucket_ids, [np.full(len(keys), shard), positions, keys, *counts]
        )

    def answers(self, reports_df: DataFrame) -> DataFrame:
        """Return one row per non-empty shard, with its ID as `route` and its packed `totals`.

        Decoding `totals` with `unpack_numbers` yields one column of sums per count column, in the
        order of the shard's keys.
        """
        sums_df = map_groups(
            self._out.deliver(reports_df), ["route"], self._sum, SHUFFLE_BLOCK_DDL
        )
        return map_groups(
            self._back.deliver(sums_df), ["route"], _join, "route bigint, totals binary"
        )

    @property
    def _out(self) -> PackedShuffle:
        return PackedShuffle(self.buckets, self.fan_out)

    @property
    def _back(self) -> PackedShuffle:
        return PackedShuffle(
            self.shards, self.fan_out * max(self.shards // self.buckets, 1)
        )

    def _sum(self, reports: pa.Table) -> list:
        bucket_id = reports["route"][0].as_py()
        (shard_ids, positions, keys, *counts), _ = unpack(reports)
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        shards_per_key = np.diff(run_starts, append=len(keys))
        for count in counts:
            count[order] = np.repeat(
                np.add.reduceat(count[order], run_starts), shards_per_key
            )
        return self._back.pack(
            bucket_id, shard_ids, [np.full(len(keys), bucket_id), positions, *counts]
        )


def _join(sums: pa.Table) -> list:
    (bucket_ids, positions, *totals), _ = unpack(sums)
    order = np.argsort(bucket_ids << 32 | positions, kind="stable")
    return [sums["route"][:1], pack_numbers([total[order] for total in totals])]
