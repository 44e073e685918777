"""Packed shuffle for large volumes of tiny records, such as n-gram counts, to avoid per-row cost.

A shard's records for one target partition are compressed into a single row, a shuffle block. If
every shard wrote to every target, blocks would shrink as the corpus grows. Each shard therefore
emits at most about `fan_out` blocks: with more targets, records are first grouped by a coarser
routing key and then repartitioned.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from shelfrank.llm.support.arrays import mix64, offsets, run_start_mask
from shelfrank.llm.support.batches import map_groups

SHUFFLE_BLOCK_DDL = "route bigint, lane bigint, numbers binary, texts binary"
FAN_OUT = 16_384

_NUMBER_BYTES = 8


@dataclass(frozen=True)
class PackedShuffle:
    """Shuffles records (integers plus an optional text) to about `targets` partitions."""

    targets: int
    fan_out: int = FAN_OUT

    def pack(
        self,
        shard_id: int,
        target_ids: np.ndarray,
        columns: list,
        texts: pa.Array | None = None,
    ) -> list:
        """Pack a shard's records into shuffle blocks, returned as `SHUFFLE_BLOCK_DDL` columns."""
        lengths = [] if texts is None else [pc.binary_length(texts).to_numpy()]
        lane = int(mix64(np.array([shard_id], np.uint64))[0])
        return self._cut(1, lane, [target_ids, *lengths, *columns], texts)

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Run the remaining hops so that each block has a single target, given by its `route`."""
        for hop in range(2, self._hops + 1):
            blocks = map_groups(
                blocks, ["route", "lane"], partial(self._relay, hop), SHUFFLE_BLOCK_DDL
            )
        return blocks

    @property
    def _hops(self) -> int:
        return max(ceil(log(self.targets, self.fan_out)), 1)

    def _relay(self, hop: int, blocks: pa.Table) -> list:
        return self._cut(hop, blocks["lane"][0].as_py(), *_unpack_blocks(blocks))

    def _cut(self, hop: int, lane: int, columns: list, texts: pa.Array | None) -> list:
        hop_fan_out = ceil(self.targets ** (1 / self._hops))
        routes = columns[0].astype(np.uint64)
        if hop < self._hops:
            routes = mix64(routes) % hop_fan_out**hop
        order = np.argsort(
            routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
        )
        routes = routes[order].view(np.int64)
        bounds = np.append(np.flatnonzero(run_start_mask(routes)), len(routes))
        packed_numbers = pack_numbers([column[order] for column in columns], bounds)
        packed_texts = (
            [None] * len(packed_numbers)
            if texts is None
            else _pack_texts(texts.take(order), bounds)
        )
        lanes = np.full(len(packed_numbers), lane % hop_fan_out ** (self._hops - hop))
        return [routes[bounds[:-1]], lanes, packed_numbers, packed_texts]


def unpack(blocks: pa.Table) -> tuple[list[np.ndarray], pa.Array | None]:
    """Decode the integer columns and texts from one or more shuffle blocks."""
    columns, texts = _unpack_blocks(blocks)
    return columns[1 if texts is None else 2 :], texts


def pack_numbers(
    columns: list[np.ndarray], bounds: np.ndarray | None = None
) -> list[bytes]:
    """Compress equal-length integer columns into one payload per `bounds` range (default: all rows).

    Values are split into byte planes, and high-order planes that are all zero are omitted.
    """
    planes = []
    for column in columns:
        values = column.astype("<u8")
        byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
        planes.append(
            values.view(np.uint8).reshape(-1, _NUMBER_BYTES)[:, :byte_width].T.copy()
        )
    header = bytes([len(planes), *map(len, planes)])
    matrix = np.concatenate(planes)
    compress = zstandard.ZstdCompressor(level=1).compress
    row_ranges = pairwise([0, len(columns[0])] if bounds is None else bounds.tolist())
    # copy() moves whole rows; tobytes() on a non-contiguous slice would gather byte by byte.
    return [
        header + compress(matrix[:, start:stop].copy().tobytes())
        for start, stop in row_ranges
    ]


def unpack_numbers(*packed: bytes) -> list[np.ndarray]:
    """Decode and concatenate `pack_numbers` payloads into signed 64-bit columns."""
    decompress = zstandard.ZstdDecompressor().decompress
    num_columns = packed[0][0]
    chunks = []
    for payload in packed:
        widths = payload[1 : num_columns + 1]
        matrix = np.frombuffer(
            decompress(payload[num_columns + 1 :]), np.uint8
        ).reshape(sum(widths), -1)
        chunks.append((widths, matrix))

    bounds = offsets([matrix.shape[1] for _, matrix in chunks]).tolist()
    columns = [
        np.zeros((bounds[-1], _NUMBER_BYTES), np.uint8) for _ in range(num_columns)
    ]
    for (widths, matrix), (start, stop) in zip(chunks, pairwise(bounds)):
        planes = iter(matrix)
        for column, width in zip(columns, widths):
            for byte_index in range(width):
                column[start:stop, byte_index] = next(planes)
    return [column.view("<i8").ravel() for column in columns]


def _unpack_blocks(blocks: pa.Table) -> tuple[list[np.ndarray], pa.Array | None]:
    columns = unpack_numbers(*blocks["numbers"].to_pylist())
    if blocks["texts"].null_count:
        return columns, None
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, blocks["texts"].to_pylist())
    )
    buffers = [None, pa.py_buffer(offsets(columns[1])), pa.py_buffer(data)]
    return columns, pa.Array.from_buffers(pa.large_binary(), len(columns[1]), buffers)


def _pack_texts(texts: pa.Array, bounds: np.ndarray) -> list[bytes]:
    _, offset_buffer, data = texts.cast(pa.large_binary()).buffers()
    byte_ranges = pairwise(np.frombuffer(offset_buffer, np.int64)[bounds].tolist())
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(data[start:stop]) for start, stop in byte_ranges]
