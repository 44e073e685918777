"""Detect benchmark contamination in documents with word-level approximate string matching.

An item that allows k edits is split into k + 1 pieces. Each edit affects at most one piece, so by
the pigeonhole principle every match contains at least one unchanged piece. Pieces are looked up
exactly, and only the windows around hits are verified, using the bit-parallel edit distance of
Myers (1999). There are no false negatives.

Thousands of items may share a piece, such as a common question prefix. Hits are therefore processed
in bounded blocks, and a hit is verified only if all but at most k of the item's words appear near
their expected positions.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.support.arrays import (
    InvertedIndex,
    offsets,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
)
from shelfrank.llm.support.batches import add_text_columns, to_str_list
from shelfrank.llm.support.tables import materialize_for_join
from shelfrank.llm.support.words import TokenizedTexts, split_words
from shelfrank.operators.joins import lookup_join, union_all
from shelfrank.storage.scratch import materialize

_LEAKS_DDL = "array<struct<item_id: bigint, distance: int, start: bigint, end: bigint>>"

# Approximate number of hits, or words of candidate items, held in memory at once.
_BLOCK_SIZE = 1 << 18
_ITEM_BATCH_SIZE = 256


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `leaks` and `contaminated` columns by matching `text` against benchmark items.

    `benchmark` has columns `item_id` and `text`. An item is leaked if its word-level edit distance
    (insertions, deletions and substitutions) to some span of the text is at most `error_rate` times
    its word count. Case and punctuation are ignored. `leaks` lists each leaked item once, sorted by
    `item_id`, with the `distance` and the `start` and `end` code point offsets of its best match.
    Ties go to the earliest match.

    Items are broadcast in indexes of about `index_bytes` of text. A larger benchmark requires one
    scan of the documents per index and gives the same result; only the leaks are materialized
    between scans.

    An item too short to allow an edit must match exactly, and one that is null or has no words
    matches nothing. In scripts without spaces, every character counts as a word. Items are
    deduplicated, and a null `item_id` is reported as null. Null and empty texts are never
    contaminated, long texts are not truncated, and each row is checked independently of its id.
    An empty benchmark flags no rows, and empty `docs` gives an empty result. Existing `leaks` and
    `contaminated` columns are replaced.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and less than 1.")
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    items = items.filter(F.col("text").isNotNull()).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    num_passes = ceil(total_bytes / index_bytes)

    def run_search_pass(df: DataFrame, pass_idx: int) -> DataFrame:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_passes) == pass_idx
        ).toArrow()
        ids = shard["item_id"].to_pylist()
        texts = to_str_list(shard["text"])
        index = PieceIndex(ids, texts, error_rate)
        search = partial(_search, df.sparkSession.sparkContext.broadcast(index))
        return add_text_columns(df, search, f"leaks {_LEAKS_DDL}")

    result_df = run_search_pass(docs, 0)
    if num_passes > 1:
        scans = (run_search_pass(docs.select("text"), i) for i in range(1, num_passes))
        leak_dfs = (
            scan.select(_text_digest(), F.explode("leaks").alias("leak"))
            for scan in scans
        )
        result_df = _append_leaks(result_df, union_all(map(materialize, leak_dfs)))
    return result_df.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


class PieceIndex:
    """Inverted index of benchmark item pieces, keyed by word count and hash."""

    def __init__(
        self, item_ids: Sequence[int], texts: Sequence[str], error_rate: float
    ) -> None:
        batch_starts = range(0, max(len(texts), 1), _ITEM_BATCH_SIZE)
        batches = (
            split_words(texts[start : start + _ITEM_BATCH_SIZE])
            for start in batch_starts
        )
        batch_arrays = [(batch.hashes, np.diff(batch.bounds)) for batch in batches]
        self._hashes, self._lengths = map(np.concatenate, zip(*batch_arrays))
        self._bounds = offsets(self._lengths)
        self.item_ids = item_ids
        self.budgets = (self._lengths * error_rate + 1e-9).astype(np.int64)

        counts = np.where(self._lengths > 0, self.budgets + 1, 0)
        items = np.repeat(np.arange(len(counts)), counts)
        piece_idx = concat_ranges(0, counts)
        starts, stops = (
            (piece_idx + n) * self._lengths[items] // counts[items] for n in (0, 1)
        )
        self._pieces = []
        for width in np.unique(stops - starts).tolist():
            mask = stops - starts == width
            keys = rolling_hashes(self._hashes, width)[
                self._bounds[items[mask]] + starts[mask]
            ]
            self._pieces.append((width, InvertedIndex(keys), items[mask], starts[mask]))

    def words_of(self, item: int) -> np.ndarray:
        return self._hashes[self._bounds[item] : self._bounds[item + 1]]

    def stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate windows as (text, item, start word, stop word), merging overlaps."""
        num_words = len(words.hashes)
        word_keys = np.sort(
            _pack_word_position_keys(words.hashes, np.arange(num_words), num_words)
        )
        candidate_starts = defaultdict(set)
        for hits in self._hits(words):
            for text_idx, item, start in hits[
                self._may_fit(word_keys, *hits.T[1:])
            ].tolist():
                candidate_starts[text_idx, item].add(start)

        for (text_idx, item), starts in candidate_starts.items():
            budget = self.budgets[item]
            length = self._lengths[item]
            starts = np.array(sorted(starts)) - words.bounds[text_idx]
            for run in np.split(
                starts, np.flatnonzero(np.diff(starts) > length + 2 * budget) + 1
            ):
                yield text_idx, item, max(run[0] - budget, 0), run[-1] + length + budget

    def _hits(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield blocks of exact piece matches as rows of (text, item, implied item start)."""
        for width, index, items, piece_starts in self._pieces:
            for positions, pieces in index.find_in_blocks(
                rolling_hashes(words.hashes, width), _BLOCK_SIZE
            ):
                text_indices = np.searchsorted(words.bounds, positions, "right") - 1
                columns = np.stack(
                    [text_indices, items[pieces], positions - piece_starts[pieces]]
                )
                columns = columns[:, np.lexsort(columns)]
                hits = columns.T[
                    np.any([run_start_mask(column) for column in columns], axis=0)
                ]
                block_ids = np.cumsum(self._lengths[hits[:, 1]]) // _BLOCK_SIZE
                yield from np.split(hits, np.flatnonzero(np.diff(block_ids)) + 1)

    def _may_fit(
        self, word_keys: np.ndarray, items: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that could match within their edit budget.

        k edits remove at most k of an item's words and shift the rest by at most k positions.
        """
        lengths = self._lengths[items]
        budgets = self.budgets[items]
        num_words = len(word_keys)
        item_hashes = self._hashes[concat_ranges(self._bounds[items], lengths)]
        expected_pos = concat_ranges(starts, lengths)
        max_shift = np.repeat(budgets, lengths)
        low, high = (
            _pack_word_position_keys(item_hashes, expected_pos + shift, num_words)
            for shift in (-max_shift, max_shift)
        )
        nearest = word_keys.take(np.searchsorted(word_keys, low), mode="clip")
        is_missing = (nearest < low) | (nearest > high)
        return (
            np.add.reduceat(is_missing, offsets(lengths)[:-1], dtype=np.int64)
            <= budgets
        )


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance of `pattern` to any span of `text`, and its earliest end.

    Bit i of `v_pos` or `v_neg` marks a vertical delta of +1 or -1 between row i and the row above
    in the current column of the distance matrix. Python's arbitrary-precision integers allow bit
    vectors of any length.
    """
    match_masks = defaultdict(int)
    for bit, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << bit
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        v_pos = ((h_neg << 1) | ~(diag_zero | (h_pos << 1))) & full_mask
        v_neg = (h_pos << 1) & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _pack_word_position_keys(
    hashes: np.ndarray, positions: np.ndarray, num_words: int
) -> np.ndarray:
    """Build keys that sort by word hash, then by position among `num_words` words."""
    bits = num_words.bit_length()
    return (hashes >> bits << bits) | positions.clip(0, num_words).astype(np.uint64)


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _append_leaks(docs: DataFrame, new_leaks: DataFrame) -> DataFrame:
    """Append each `leak` in `new_leaks` to the `leaks` column, joining on the text's `digest`."""
    by_digest = (
        new_leaks.distinct().groupBy("digest").agg(F.collect_list("leak").alias("more"))
    )
    by_digest = materialize_for_join(by_digest, row_bytes=96 + 48 * F.size("more"))
    joined = lookup_join(
        docs.select(F.struct("*").alias("row"), _text_digest()), by_digest, ["digest"]
    )
    leaks = F.coalesce(F.concat("row.leaks", "more"), "row.leaks")
    return joined.select(F.col("row").withField("leaks", leaks).alias("row")).select(
        "row.*"
    )


def _search(shared: Broadcast, texts: list[str]) -> list[list]:
    index: PieceIndex = shared.value
    words = split_words(texts)
    leaks = [{} for _ in texts]
    for text_idx, item, start, stop in index.stretches(words):
        pattern = index.words_of(item).tolist()
        window = words.of_text(text_idx)[start:stop].tolist()
        distance, end = find_best_match_end(pattern, window)
        cutoff = (
            leaks[text_idx][item][1]
            if item in leaks[text_idx]
            else index.budgets[item] + 1
        )
        if distance < cutoff:
            _, length = find_best_match_end(pattern[::-1], window[:end][::-1])
            span = words.span(text_idx, start + end - length, start + end)
            leaks[text_idx][item] = (index.item_ids[item], distance, *span)
    return [[list(text_leaks.values()) for text_leaks in leaks]]
