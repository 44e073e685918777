"""NumPy helpers for hashing and for ragged data stored in flat arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of `width` unsigned 64-bit values."""
    if len(values) < width:
        return values[:0]
    if width == 1:
        return values
    half_width = width // 2
    half_hashes = rolling_hashes(values, half_width)
    hashes = (
        half_hashes[:-half_width] * np.uint64(pow(GOLDEN_RATIO_64, half_width, 1 << 64))
        + half_hashes[half_width:]
    )
    return (
        hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + values[width - 1 :]
        if width % 2
        else hashes
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


class InvertedIndex:
    """An index from 64-bit hashes to entries, each identified by its position in `keys`."""

    def __init__(self, keys: np.ndarray) -> None:
        self._entries = np.argsort(keys, kind="stable")
        self._keys = keys[self._entries]
        # Nearly all probes miss, and a sparse occupancy table rejects them faster than a search.
        self._bits = min(len(keys).bit_length() + 8, 25)
        self._occupied = np.zeros(1 << self._bits, bool)
        self._occupied[self._cells(keys)] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and entry index of every match, in probe order."""
        return self._listed(*self._matches(probes))

    def find_in_blocks(
        self, probes: np.ndarray, block_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the results of `find` in non-empty blocks.

        A block can exceed `block_size` by at most the matches of one probe.
        """
        matches = np.stack(self._matches(probes))
        matches = matches[:, matches[-1] > 0]
        block_starts = np.flatnonzero(
            run_start_mask(offsets(matches[-1])[:-1] // block_size)
        )
        for start, stop in pairwise([*block_starts, matches.shape[1]]):
            yield self._listed(*matches[:, start:stop])

    def _matches(self, probes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each candidate probe's index, start in the sorted keys, and match count."""
        candidates = np.flatnonzero(self._occupied.take(self._cells(probes)))
        starts = np.searchsorted(self._keys, probes[candidates], "left")
        return (
            candidates,
            starts,
            np.searchsorted(self._keys, probes[candidates], "right") - starts,
        )

    def _listed(
        self, probe_indices: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple:
        return (
            np.repeat(probe_indices, counts),
            self._entries[concat_ranges(starts, counts)],
        )

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(GOLDEN_RATIO_64)) >> (64 - self._bits)).view(np.int64)
