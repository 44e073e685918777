"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of letters, digits and combining marks. Case is ignored, and all other characters
are delimiters. In scripts that are written without spaces, each character is a word.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np

from shelfrank.llm.support.arrays import GOLDEN_RATIO_64, mix64, offsets

_GOLDEN_RATIO_INVERSE = pow(GOLDEN_RATIO_64, -1, 1 << 64)

# Half-open Unicode ranges for Thai and Lao, Myanmar, Khmer, kana, and CJK ideographs (last four).
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),
        (0x1000, 0x10A0),
        (0x1780, 0x1800),
        (0x3040, 0x3100),
        (0x3400, 0x4DC0),
        (0x4E00, 0xA000),
        (0xF900, 0xFB00),
        (0x20000, 0x40000),
    ]
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch with batch-wide word indices. Text `t` spans `bounds[t]:bounds[t + 1]`."""

    bounds: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray
    _text_starts: np.ndarray
    _folded: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._hashes_up_to(self._ends)

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash each word's prefix, with an offset to distinguish it from whole-word hashes."""
        return (
            self._hashes_up_to(np.minimum(self._starts + prefix_length, self._ends))
            + prefix_length
        )

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def letters(self) -> np.ndarray:
        """Return the concatenated lowercase code points of all words."""
        return self._folded.compress(self._folded != 0)

    def at_letters(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in `letters()` to the indices of the words containing them."""
        return np.searchsorted(np.cumsum(self._ends - self._starts), positions, "right")

    def after(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the first word starting at or after each `to_code_points` position."""
        return np.searchsorted(self._starts, positions)

    def span(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Convert the word range `start:stop` to a half-open code point range, both text-relative."""
        word_offset = self.bounds[text_index]
        char_offset = self._text_starts[text_index]
        return int(self._starts[word_offset + start] - char_offset), int(
            self._ends[word_offset + stop - 1] - char_offset
        )

    @cached_property
    def _sums(self) -> np.ndarray:
        return np.cumsum(self._folded * _powers(GOLDEN_RATIO_64, len(self._folded)))

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        """Compute polynomial word hashes from prefix sums, dividing out the positional factor."""
        shifted = self._sums.take(ends - 1) - self._sums.take(self._starts - 1)
        return mix64(
            shifted
            * _powers(_GOLDEN_RATIO_INVERSE, len(self._folded)).take(self._starts)
        )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Join and pad the texts with spaces, returning the code points and each text's start offset."""
    joined = f" {' '.join(texts)} ".encode("utf-32-le", "surrogatepass")
    return (
        np.frombuffer(joined, np.uint32),
        offsets([len(text) + 1 for text in texts]) + 1,
    )


def split_words(texts: Sequence[str]) -> TokenizedTexts:
    code_points, text_starts = to_code_points(texts)
    folded = _case_fold_table().take(code_points)
    is_word_char = folded != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    candidates = np.flatnonzero(folded >= int(_UNSPACED_SCRIPT_RANGES[0]))
    unspaced = candidates[
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, folded[candidates], "right") % 2 == 1
    ]
    if len(unspaced):
        splits = np.union1d(
            unspaced[is_word_char[unspaced - 1]],
            unspaced[is_word_char[unspaced + 1]] + 1,
        )
        boundaries = np.sort(np.concatenate([boundaries, splits, splits]))
    starts, ends = boundaries[::2], boundaries[1::2]
    return TokenizedTexts(
        np.searchsorted(starts, text_starts), starts, ends, text_starts, folded
    )


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase form, with 0 for non-word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LNM" else 0
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, max(count.bit_length(), 19))[:count]


@lru_cache(maxsize=4)
def _power_table(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))
