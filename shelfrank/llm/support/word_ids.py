"""Dictionary encoding for a shard's space-separated words (compared bytewise) and n-gram hashes."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfrank.llm.support.arrays import run_start_mask

# Texts are separated by a standalone newline token, which has ID 0.
BREAK_TOKEN = b" \n "


def build_lowercase_table(spaces: bytes, breaks: bytes = b"") -> bytes:
    """Build a `bytes.translate` table: A-Z to a-z, `spaces` to a space, `breaks` to a newline."""
    from_bytes = string.ascii_uppercase.encode() + spaces + breaks
    to_bytes = (
        string.ascii_lowercase.encode() + b" " * len(spaces) + b"\n" * len(breaks)
    )
    return bytes.maketrans(from_bytes, to_bytes)


def encode_words(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Return the text's word IDs, with a leading `BREAK_TOKEN`, and the vocabulary indexed by ID."""
    words = pc.split_pattern(
        pa.array([BREAK_TOKEN + text], pa.large_binary()), " "
    ).flatten()
    encoded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of uint64 `hashes` and their inverse indices.

    Replacing each hash's low bits with its index allows a plain sort, which is several times
    faster than argsort. A second sort fixes the few hashes that differ only in those bits.
    """
    index_bits = len(hashes).bit_length()
    sort_keys = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    sort_keys.sort()
    order = (sort_keys & (1 << index_bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        order = order[fixup_order]
        sorted_hashes = sorted_hashes[fixup_order]
    is_run_start = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_hashes[is_run_start], inverse
