"""Bidirectional FM-index over word ids (Lam et al., 2009), traversed one n-gram length at a time.

The rotations of the text and of the reversed text are sorted. An n-gram corresponds to an interval
of rows in each sort order, and the size of either interval is its count. The Burrows-Wheeler
transform of the text gives the n-gram's left extensions, and that of the reversed text gives its
right extensions.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from shelfrank.llm.support.arrays import offsets, concat_ranges, run_start_mask

_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1


class Ngrams(NamedTuple):
    """A batch of n-grams, each extending the n-gram indexed by `parents` with a word in `words`."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    forward_rows: np.ndarray
    backward_rows: np.ndarray


class NgramLevel(NamedTuple):
    """N-grams of one length, with their one-word left and right extensions."""

    ngrams: Ngrams
    left: Ngrams
    right: Ngrams


class FMIndex:
    """Index of n-grams with up to `depth` words.

    The text must start with the sentinel id 0, which never appears in an n-gram.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth, self._size = depth, len(text)
        self._forward = _BurrowsWheelerTransform(text, depth)
        self._backward = _BurrowsWheelerTransform(text[::-1], depth)

    def levels(
        self, selector: Callable[[Ngrams], np.ndarray] | None = None
    ) -> Iterator[NgramLevel]:
        """Yield the n-grams of each length from 1 to `depth`.

        If given, `selector` returns the indices of the n-grams to yield and extend at each level.
        """
        zero = np.zeros(1, np.int64)
        ngrams = self.extend_right(Ngrams(zero, zero, zero + self._size, zero, zero))
        for _ in range(self.depth):
            if selector:
                selected = selector(ngrams)
                ngrams = Ngrams(*(column[selected] for column in ngrams))
            level = NgramLevel(
                ngrams, self.extend_left(ngrams), self.extend_right(ngrams)
            )
            yield level
            ngrams = level.right

    def extend_left(self, ngrams: Ngrams) -> Ngrams:
        fields = self._forward.extend(
            ngrams.counts, ngrams.forward_rows, ngrams.backward_rows
        )
        return Ngrams(*fields)

    def extend_right(self, ngrams: Ngrams) -> Ngrams:
        *fields, backward_rows, forward_rows = self._backward.extend(
            ngrams.counts, ngrams.backward_rows, ngrams.forward_rows
        )
        return Ngrams(*fields, forward_rows, backward_rows)


class _BurrowsWheelerTransform:
    """The BWT for one direction, stored as its first column and last-to-first (LF) mapping.

    Rotations are sorted by their first `depth` words only, which is sufficient for the intervals of
    n-grams up to that length. Long repeats therefore add no extra cost.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        text, rows = text.astype(np.int64), np.arange(len(text))
        last_column = text[_sort_rotations(text, depth) - 1]
        sorted_keys = np.sort(last_column << _ROW_BITS | rows)
        self._first_column = (sorted_keys >> _ROW_BITS).astype(np.int32)
        self._last_to_first = np.empty(len(text), np.int32)
        self._last_to_first[sorted_keys & _ROW_MASK] = rows

    def extend(
        self, counts: np.ndarray, rows: np.ndarray, opposite_rows: np.ndarray
    ) -> list:
        """Split each interval by its preceding word.

        Returns the parents, words, counts and start rows in both directions. The rows for one word
        map to a single interval in this direction. In the opposite direction they stay within the
        parent's interval, after the rows of all smaller words.
        """
        parents = np.repeat(np.arange(len(counts)), counts)
        lf_rows = self._last_to_first[concat_ranges(rows, counts)]
        lf_rows = np.sort(parents << _ROW_BITS | lf_rows) & _ROW_MASK
        words = self._first_column[lf_rows]
        starts = np.flatnonzero(run_start_mask(parents) | run_start_mask(words))
        sizes = np.diff(starts, append=len(words))
        non_sentinel = np.flatnonzero(words[starts])
        starts, parents = starts[non_sentinel], parents[starts[non_sentinel]]
        opposite_starts = (opposite_rows - offsets(counts)[:-1])[parents] + starts
        return [
            parents,
            words[starts],
            sizes[non_sentinel],
            lf_rows[starts],
            opposite_starts,
        ]


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the rotations, sorted by their first `depth` words.

    Uses an LSD radix sort. Each pass packs as many words as fit into one integer along with the row
    index, since sorting integers directly is several times faster than an argsort.
    """
    row_bits = len(text).bit_length()
    word_bits = int(text.max(initial=1)).bit_length()
    stride = (63 - row_bits) // word_bits
    order = rows = np.arange(len(text))
    for start in reversed(range(0, depth, stride)):
        keys = np.roll(text, -start)
        for shift in range(start + 1, min(start + stride, depth)):
            keys = keys << word_bits | np.roll(text, -shift)
        order = order[np.sort(keys[order] << row_bits | rows) & (1 << row_bits) - 1]
    return order
