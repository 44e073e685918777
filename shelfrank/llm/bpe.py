"""Byte-level BPE encoding and decoding with a given table of merge ranks."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfrank.llm.support.arrays import offsets, concat_ranges
from shelfrank.llm.support.batches import add_columns, add_text_columns, list_array

# Pre-tokenization: contractions, words, numbers, punctuation and spaces are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are deduplicated within a slice before merging, so large slices avoid most merge work.
_SLICE_BYTES = 2 << 20
# Segment trees with this many leaves in total fit in the CPU cache.
_BLOCK_LEAVES = 1 << 16
_PADDING, _NO_PAIR = -1, 1 << 30


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by rank, and the merge rank of every pair that concatenates to a token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a driver-local file with one base64 token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise ValueError("A byte-level table needs a token for each single byte.")
        pairs = [
            ((ranks[token[:split_at]] << 32) | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        pair_keys, pair_ranks = np.array(
            [*sorted(pairs), (np.iinfo(np.int64).max, _NO_PAIR)]
        ).T.copy()
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        return cls(tokens, np.array(byte_ids), pair_keys, pair_ranks)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_PAIR
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, encoding each match of `pattern` separately.

    There are no special tokens. Null or empty text yields no tokens. Text is never truncated, and
    a piece of n bytes takes O(n log n) time. Among pairs of equal rank, the leftmost merges first.
    Rows are encoded independently, regardless of id, and empty input gives an empty result.
    An existing `token_ids` column is replaced.
    """
    encode_batch = partial(
        _encode, docs.sparkSession.sparkContext.broadcast(vocabulary), pattern
    )
    return add_text_columns(
        docs, encode_batch, "token_ids array<int>", slice_bytes=_SLICE_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column of that name.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    df = df.withColumn("token_ids", df["token_ids"].cast("array<int>"))
    decode_batch = partial(_decode, df.sparkSession.sparkContext.broadcast(vocabulary))
    return add_columns(df, "token_ids", decode_batch, "decoded binary")


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: list[str]) -> list[pa.Array]:
        (ids,) = _encode(broadcast_vocabulary, pattern, texts)
        return [ids, *_decode(broadcast_vocabulary, ids)]

    ddl = "token_ids array<int>, decoded binary"
    return add_text_columns(docs, round_trip_batch, ddl, slice_bytes=_SLICE_BYTES)


def merge_pairs(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to each row of token ids, always merging the lowest-rank pair first.

    Rows must end in padding and have a power-of-two width. Each row has a segment tree over its
    positions: a leaf holds `rank * width + position` for the pair starting there, and an internal
    node holds the minimum of its children, so the root identifies the leftmost lowest-rank pair.
    A merge replaces the right token with padding and updates three leaves: those of the right
    token, the left token and the previous remaining token.
    Merging is vectorized across rows, with one merge per row per iteration.
    """
    num_rows, width = tokens.shape
    ids = tokens.flatten()
    indices = np.arange(ids.size).reshape(tokens.shape)
    next_index = np.roll(indices, -1, 1).ravel()
    prev_index = np.roll(indices, 1, 1).ravel()
    heights = np.arange(width.bit_length())[:, None]

    def compute_leaf(index: np.ndarray) -> np.ndarray:
        return vocabulary.rank_of(ids[index], ids[next_index[index]]) * width + (
            index & (width - 1)
        )

    def update_leaf(
        root: np.ndarray, index: np.ndarray, value: np.ndarray | int
    ) -> None:
        path = (width + (index & (width - 1))) >> heights
        minima = np.empty_like(path)
        minima[0], minima[1:] = value, nodes[root - 1 + (path[:-1] ^ 1)]
        nodes[root - 1 + path] = np.minimum.accumulate(minima)

    trees = np.empty((num_rows, 2 * width), np.int64)
    trees[:, width:] = compute_leaf(indices)
    for level_size in width >> heights[1:, 0]:
        children = trees[:, 2 * level_size : 4 * level_size]
        trees[:, level_size : 2 * level_size] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    nodes = trees.reshape(-1)

    roots = np.arange(num_rows) * 2 * width + 1
    while len(roots := roots[nodes[roots] < _NO_PAIR * width]):
        rank, position = np.divmod(nodes[roots], width)
        left = (roots >> 1) + position
        right = next_index[left]
        predecessor = prev_index[left]
        successor = next_index[right]
        ids[left], ids[right] = rank, _PADDING
        next_index[left], prev_index[successor] = successor, left
        update_leaf(roots, right, _NO_PAIR * width)
        update_leaf(roots, left, compute_leaf(left))
        update_leaf(roots, predecessor, compute_leaf(predecessor))
    return ids.reshape(tokens.shape)


def _encode(vocabulary: Broadcast, pattern: str, texts: list[str]) -> list[pa.Array]:
    pretokenize = regex.compile(pattern).findall
    pieces = [
        pa.array(pretokenize(text, concurrent=False), pa.string()) for text in texts
    ]
    dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
    tokens = _encode_pieces(dict_encoded.dictionary, vocabulary.value).take(
        dict_encoded.indices
    )
    return [
        list_array(
            tokens.values, tokens.offsets.take(offsets([len(p) for p in pieces]))
        )
    ]


def _encode_pieces(pieces: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each piece's token ids. Multi-token pieces are batched by length for merging."""
    lengths = pc.binary_length(pieces).to_numpy()
    byte_offsets = offsets(lengths)
    ids = vocabulary.byte_ids[
        np.frombuffer(pieces.buffers()[2], np.uint8)[: byte_offsets[-1]]
    ]
    piece_ids = (
        pc.index_in(pieces.cast(pa.binary()), vocabulary.tokens)
        .fill_null(-1)
        .to_numpy()
    )
    is_single_token = piece_ids >= 0
    ids[np.repeat(is_single_token, lengths)] = _PADDING
    ids[byte_offsets[:-1][is_single_token]] = piece_ids[is_single_token]

    for width, batch_indices in _batch_by_width(
        np.where(is_single_token, 0, 1 << np.frexp(lengths)[1])
    ):
        byte_mask = np.arange(width) < lengths[batch_indices, None]
        byte_indices = concat_ranges(
            byte_offsets[batch_indices], lengths[batch_indices]
        )
        tokens = np.full(byte_mask.shape, _PADDING)
        tokens[byte_mask] = ids[byte_indices]
        ids[byte_indices] = merge_pairs(tokens, vocabulary)[byte_mask]
    token_mask = ids != _PADDING
    return list_array(
        ids[token_mask].astype(np.int32), offsets(token_mask)[byte_offsets]
    )


def _batch_by_width(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield cache-sized batches of (width, piece indices) for each width greater than 1."""
    for width in np.unique(widths[widths > 1]).tolist():
        indices = np.flatnonzero(widths == width)
        batch_size = max(_BLOCK_LEAVES // width, 1)
        for start in range(0, len(indices), batch_size):
            yield width, indices[start : start + batch_size]


def _decode(vocabulary: Broadcast, lists: pa.Array) -> list[pa.Array]:
    tokens = vocabulary.value.tokens
    ids = pc.list_flatten(lists)
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    list_offsets = offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    decoded = pc.binary_join(
        list_array(tokens.take(pc.if_else(in_range, ids, None)), list_offsets), b""
    )
    return [pc.if_else(lists.is_valid(), decoded, None)]
