"""Suffix array utilities for finding repeated sequences in token streams."""

import numpy as np

from shelfrank.llm.support.arrays import run_start_mask


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied, so unique text is resolved quickly.
    """
    num_tokens = len(tokens)
    suffix_array = np.arange(num_tokens)
    ranks = np.zeros(num_tokens + 1, np.int64)
    tied_indices = np.arange(num_tokens)
    keys = tokens
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffix_array[tied_indices] = suffixes = suffix_array[tied_indices][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied_indices * is_run_start) + 1
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied_indices = tied_indices[unresolved]
        suffixes = suffixes[unresolved]
        keys = (
            ranks[suffixes] * (num_tokens + 1)
            + ranks[np.minimum(suffixes + prefix_length, num_tokens)]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    tokens: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor.

    Lengths are capped at `max_length`. The token stream must end with a unique sentinel.
    """
    lcp = np.zeros(len(suffix_array), np.int64)
    matching = np.arange(1, len(suffix_array))
    for offset in range(max_length):
        matching = matching[
            tokens[suffix_array[matching - 1] + offset]
            == tokens[suffix_array[matching] + offset]
        ]
        lcp[matching] += 1
    return lcp


def assign_run_ids(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based ids to token runs. Two runs share an id if and only if they are equal.

    Suffixes that start with the same run form a contiguous interval of the suffix array.
    """
    suffix_array = build_suffix_array(tokens)
    lcp = build_lcp_array(tokens, suffix_array, lengths.max(initial=0))
    ranks = np.argsort(suffix_array)[starts]
    interval_ids = np.zeros(len(starts), np.int64)
    for length in np.unique(lengths):
        length_mask = lengths == length
        interval_ids[length_mask] = np.cumsum(lcp < length)[ranks[length_mask]]
    return np.unique(lengths << 32 | interval_ids, return_inverse=True)[1]


def count_distinct_pages(run_ids: np.ndarray, page_ids: np.ndarray) -> np.ndarray:
    """Count distinct pages per run id, given the run id and page id of each occurrence."""
    return np.bincount(np.unique_counts((run_ids << 32) | page_ids).values >> 32)
