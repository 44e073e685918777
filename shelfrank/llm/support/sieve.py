"""Distributed counting filter that finds each shard's frequent-key candidates in a few bits per key.

Keys are hashed into slots, and each slot's count is summed across shards. A slot's count is an
upper bound on the corpus frequency of its keys, so there are no false negatives. A false positive
only adds work to the exact count that follows. The number of slots grows with the corpus, so they
are never collected: they are aggregated by bucket, and a shard only receives results for the slots
it reported.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.support.arrays import InvertedIndex, run_start_mask
from shelfrank.llm.support.batches import map_groups
from shelfrank.llm.support.parcels import (
    SHUFFLE_BLOCK_DDL,
    PackedShuffle,
    pack_numbers,
    unpack,
    unpack_numbers,
)

# The mean slot count is min_count / _SELECTIVITY, so at most one slot in _SELECTIVITY can reach
# the threshold. However, the number of slots is capped at the number of occurrences.
_SELECTIVITY = 16


@dataclass(frozen=True)
class Sieve:
    """Counting filter with `shards` buckets of `width` slots. Keys must be uniform 64-bit hashes."""

    shards: int
    width: int
    min_count: int
    fan_out: int

    @classmethod
    def sized(
        cls, num_shards: int, num_occurrences: int, min_count: int, fan_out: int
    ) -> "Sieve":
        num_slots = num_occurrences * _SELECTIVITY / max(min_count, _SELECTIVITY)
        return cls(num_shards, max(ceil(num_slots / num_shards), 1), min_count, fan_out)

    def report(self, shard_id: int, keys: np.ndarray) -> list:
        """Count a shard's keys (one per occurrence) by slot and return `SHUFFLE_BLOCK_DDL` columns."""
        slots, counts = np.unique_counts(self._cells(keys).view(np.int64))
        bucket_ids, slot_offsets = np.divmod(slots, self.width)
        columns = [
            _delta_encode(slot_offsets, bucket_ids),
            counts.clip(max=self.min_count),
        ]
        return self._parcels.pack(
            shard_id, bucket_ids, [np.full(len(slots), shard_id), *columns]
        )

    def answers(self, partial_counts: DataFrame) -> DataFrame:
        """Return one row per shard with candidates: `route` (shard ID) and `passed` (their slots)."""
        candidates = map_groups(
            self._parcels.deliver(partial_counts),
            ["route"],
            self._sum,
            SHUFFLE_BLOCK_DDL,
        )
        routed = self._parcels.deliver(candidates)
        return map_groups(routed, ["route"], self._join, "route bigint, passed binary")

    @staticmethod
    def opened(shard_result: pa.Table) -> InvertedIndex:
        """Decode a shard's row from `answers`, if any, into the slot index used by `passing`."""
        deltas = (
            unpack_numbers(*shard_result["passed"].to_pylist())[0]
            if len(shard_result)
            else []
        )
        return InvertedIndex(np.cumsum(deltas, dtype=np.int64).view(np.uint64))

    def passing(self, slot_index: InvertedIndex, keys: np.ndarray) -> np.ndarray:
        """Return the ascending indices of the shard's keys that may be frequent."""
        return slot_index.find(self._cells(keys))[0]

    @property
    def _parcels(self) -> PackedShuffle:
        return PackedShuffle(self.shards, self.fan_out)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return keys % np.uint64(self.shards * self.width)

    def _sum(self, partial_counts: pa.Table) -> list:
        bucket_id = partial_counts["route"][0].as_py()
        (shard_ids, deltas, counts), _ = unpack(partial_counts)
        slot_offsets = _delta_decode(deltas, shard_ids)
        candidates = np.flatnonzero(
            (np.bincount(slot_offsets, counts) >= self.min_count)[slot_offsets]
        )
        columns = [np.full(len(candidates), bucket_id), slot_offsets[candidates]]
        return self._parcels.pack(bucket_id, shard_ids[candidates], columns)

    def _join(self, blocks: pa.Table) -> list:
        (bucket_ids, slot_offsets), _ = unpack(blocks)
        slots = np.sort(bucket_ids * self.width + slot_offsets)
        return [blocks["route"][:1], pack_numbers([np.diff(slots, prepend=0)])]


def _delta_encode(values: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Delta-encode ascending values within each run. Most deltas fit in one byte."""
    return np.where(run_start_mask(run_ids), values, np.diff(values, prepend=0))


def _delta_decode(deltas: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Invert `_delta_encode`. The shuffle keeps each source-target run contiguous and in order."""
    prefix_sums = np.cumsum(deltas)
    starts = np.flatnonzero(run_start_mask(run_ids))
    return prefix_sums - np.repeat(
        prefix_sums[starts] - deltas[starts], np.diff(starts, append=len(deltas))
    )
