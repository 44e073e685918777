"""Encode a group of pages as one token stream and find long repeated runs with a suffix array."""

import json
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from shelfrank.llm.html_blocks import Block, extract_page_blocks
from shelfrank.llm.suffix_array import count_distinct_pages, assign_run_ids
from shelfrank.llm.support.arrays import GOLDEN_RATIO_64, mix64, offsets, concat_ranges
from shelfrank.llm.support.words import to_code_points, split_words

# Punctuation that ends a sentence or separates entries on the same line.
SENTENCE_ENDS = ".!?:;|·•。！？"


def pack_pages(pages: list[str]) -> list[bytes]:
    """Serialize and compress each page's blocks, the only page content that is shuffled."""
    compress = zstandard.ZstdCompressor(level=1).compress
    encode = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    return [
        compress(encode(list(zip(*extract_page_blocks(page)))).encode())
        for page in pages
    ]


@dataclass(frozen=True)
class PageGroup:
    """The blocks and tokens of a group of pages. Page `p` has blocks `bounds[p]:bounds[p + 1]`.

    In `tokens`, each block is encoded as its slot followed by its sentences, hashed with the host.
    A sentence is weighted by its word count and a slot has weight one, so short menu entries add up
    to a long run. Each page ends with a unique zero-weight sentinel token. `slots` holds the
    position of each block's slot token.
    """

    blocks: list[Block]
    bounds: np.ndarray
    slots: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    pages: np.ndarray

    @classmethod
    def unpack(cls, packed: list[bytes], hosts: np.ndarray) -> "PageGroup":
        decompress = zstandard.ZstdDecompressor().decompress
        parsed = [
            list(map(Block._make, zip(*json.loads(decompress(page)))))
            for page in packed
        ]
        blocks = [block for page in parsed for block in page]
        bounds = offsets(list(map(len, parsed)))

        sentences, weights, text_offsets = _hash_sentences(
            [block.text for block in blocks]
        )
        slot_hashes = mix64(np.array([block.slot + 1 for block in blocks], np.uint64))
        starts = text_offsets + np.arange(len(text_offsets))
        page_ids = np.arange(len(packed))
        ends = starts[bounds[1:]]
        pages = np.repeat(page_ids, np.diff(starts[bounds]) + 1)
        tokens = np.insert(
            np.insert(sentences, text_offsets[:-1], slot_hashes), ends, page_ids
        )
        weights = np.insert(np.insert(weights, text_offsets[:-1], 1), ends, 0)
        slots = starts[:-1] + np.repeat(page_ids, np.diff(bounds))
        return cls(
            blocks, bounds, slots, tokens + hosts.view(np.uint64)[pages], weights, pages
        )

    def by_page(self, *columns: list) -> list[list[tuple]]:
        rows = list(zip(self.blocks, *columns))
        return [rows[start:stop] for start, stop in pairwise(self.bounds.tolist())]


class TokenRuns:
    """A group's distinct token runs, with their sorted `keys` and page counts (`pages`).

    The runs are the slot tokens, plus the shortest runs reaching `min_weight` that start or end at
    each token. These cover every longer run and appear on at least as many pages as it does.
    """

    def __init__(self, group: PageGroup, min_weight: int) -> None:
        self._group = group
        sums = offsets(group.weights)
        positions = np.flatnonzero(group.weights)
        starts = np.append(
            positions, sums.searchsorted(sums[positions + 1] - min_weight, "right") - 1
        )
        stops = np.append(
            sums.searchsorted(sums[positions] + min_weight), positions + 1
        )
        pages = np.append(group.pages, [-1, -1])
        spans = np.unique_counts(
            (starts << 32 | stops)[pages[starts] == pages[stops]]
        ).values
        self._starts = spans >> 32
        self._lengths = (spans & 0xFFFFFFFF) - (spans >> 32)

        starts = np.append(group.slots, self._starts)
        lengths = np.append(np.ones_like(group.slots), self._lengths)
        run_ids = assign_run_ids(group.tokens, starts, lengths)
        first_indices = np.unique(run_ids, return_index=True)[1]
        run_tokens = group.tokens[
            concat_ranges(starts[first_indices], lengths[first_indices])
        ]
        keys = _hash_sequences(run_tokens, lengths[first_indices])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.pages = count_distinct_pages(run_ids, group.pages[starts])[order]
        self._numbers = np.argsort(order)[run_ids]

    def block_measures(self, page_counts: np.ndarray) -> list[list[int]]:
        """Return each block's weight, page frequency and slot page count, given counts per key.

        A token's page frequency is the maximum over the long runs that contain it. A block's is the
        highest frequency reached by three quarters of its tokens, by weight.
        """
        group = self._group
        slot_freqs, run_freqs = np.split(page_counts[self._numbers], [len(group.slots)])
        token_freqs = np.ones(len(group.tokens), np.int64)
        np.maximum.at(
            token_freqs,
            concat_ranges(self._starts, self._lengths),
            run_freqs.repeat(self._lengths),
        )

        block_ids = np.searchsorted(group.slots, np.arange(len(token_freqs)), "right")
        order = np.lexsort((token_freqs, block_ids))
        cum_weights = offsets(group.weights)[np.append(group.slots, len(token_freqs))]
        weights = np.diff(cum_weights)
        quartiles = np.cumsum(group.weights[order]).searchsorted(
            cum_weights[:-1] + weights // 4, "right"
        )
        return [
            weights.tolist(),
            token_freqs[order[quartiles]].tolist(),
            slot_freqs.tolist(),
        ]


def _hash_sentences(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return sentence hashes, sentence word counts and the offset of each text's first sentence."""
    words = split_words(texts)
    ends = np.flatnonzero(
        np.isin(to_code_points(texts)[0], np.uint32(list(map(ord, SENTENCE_ENDS))))
    )
    bounds = np.union1d(words.bounds, words.after(ends))
    lengths = np.diff(bounds)
    return (
        _hash_sequences(words.hashes, lengths),
        lengths,
        np.searchsorted(bounds, words.bounds),
    )


def _hash_sequences(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each of the consecutive sequences in `values`. Sequences must be non-empty."""
    hashes = mix64(
        values + concat_ranges(1, lengths).view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )
    return np.add.reduceat(hashes, offsets(lengths)[:-1])
