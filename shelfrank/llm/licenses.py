"""Detect license texts and notices in documents, reporting each match's coverage and position.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each sliding window of
character n-grams. Template fingerprints are stored in an inverted index. When a document has
enough hits along one diagonal, its words are aligned with the template in a band around it.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfrank.llm.license_templates import TEMPLATES
from shelfrank.llm.support.arrays import InvertedIndex, run_start_mask, rolling_hashes
from shelfrank.llm.support.batches import add_text_columns
from shelfrank.llm.support.words import TokenizedTexts, split_words

# Any common substring of GRAM + WINDOW - 1 letters guarantees a shared fingerprint.
GRAM, WINDOW = 9, 3
MAX_TEMPLATE_CHARACTERS = 8 << 20
# Longer than common legal phrases, but shorter than a license paragraph.
PASSAGE_WORDS = 25
# The SPDX value for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"

_MATCH, _EDIT = 2, 1
_ALIGNMENT_BAND = 12
_LICENSES_DDL = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)


class Alignment(NamedTuple):
    """A local alignment with `matched` template words in the text's word range `first:stop`."""

    score: int
    matched: int
    first: int
    stop: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Add a `licenses` column by matching `text` against (license, template text) pairs.

    Matches are sorted by `start`. Each has a `license`, a `coverage` (the fraction of template
    words matched), and `start` and exclusive `end` offsets in code points. A match must reach
    either `min_coverage` or `passage_words` matched words, so a grant without its warranty
    disclaimer, or a disclaimer alone, is reported with lower coverage. Case, punctuation and
    comment markers are ignored. An edited notice may be missed if no run of `GRAM + WINDOW - 1`
    letters is left intact.

    A match is labeled with the template's license only if it contains every bracketed phrase
    intact. Otherwise it refers to a different license or version and is labeled `UNKNOWN_LICENSE`.
    Overlaps are resolved by preferring identified licenses, then higher alignment score, then
    higher coverage, then the earlier template.

    Null and empty texts have no matches. Long texts are never truncated, and each row is scanned
    independently of its ID. Empty input yields an empty result, and an empty template list yields
    no matches. An existing `licenses` column is replaced.
    """
    if (
        sum(len(template_text) for _, template_text in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            "These templates are too many to broadcast; scan for them in parts."
        )
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))
    return add_text_columns(
        docs,
        lambda texts: [index.value.scan(texts, min_coverage, passage_words)],
        f"licenses {_LICENSES_DDL}",
    )


class TemplateIndex:
    """Tokenized templates with an inverted index from fingerprint to (template, word position)."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        self._names = [name for name, _ in templates]
        self._words = []
        self._namings = [
            _hash_bracketed_phrases(template_text) for _, template_text in templates
        ]
        keys, postings = [], []
        for template_id, (name, template_text) in enumerate(templates):
            words = split_words([template_text])
            fingerprints, letter_offsets = winnow(words)
            if not len(fingerprints):
                raise ValueError(
                    f"A template of {name} has under {GRAM + WINDOW - 1} letters."
                )
            self._words.append(words.hashes.tolist())
            keys += fingerprints.tolist()
            postings += [
                (template_id, position) for position in words.at_letters(letter_offsets)
            ]
        self._index = InvertedIndex(np.array(keys, np.uint64))
        self._postings = np.array(postings, np.int64).reshape(-1, 2)
        self._sizes = np.bincount(self._postings[:, 0])
        self._reaches = np.array(
            [_ALIGNMENT_BAND + len(words) // 4 for words in self._words]
        )

    def scan(
        self,
        texts: Sequence[str],
        min_coverage: float,
        passage_words: int = PASSAGE_WORDS,
    ) -> list[list[tuple]]:
        words = split_words(texts)
        thresholds = np.array(
            [min(min_coverage, passage_words / len(hashes)) for hashes in self._words]
        )
        matches_by_text = [[] for _ in texts]
        for text_id, template_id, low, high in self._candidates(words, thresholds):
            pattern = self._words[template_id]
            text_hashes = words.of_text(text_id)
            for match in _find_template_matches(
                pattern, text_hashes, low, high, thresholds[template_id]
            ):
                span_bytes = text_hashes[match.first : match.stop].tobytes()
                is_unknown = not all(
                    phrase in span_bytes for phrase in self._namings[template_id]
                )
                coverage = match.matched / len(pattern)
                matches_by_text[text_id].append(
                    (is_unknown, -match.score, -coverage, template_id, match)
                )

        results = []
        for text_id, matches in enumerate(matches_by_text):
            covered_positions, selected = set(), []
            for is_unknown, _, coverage, template_id, match in sorted(matches):
                if covered_positions.isdisjoint(range(match.first, match.stop)):
                    covered_positions.update(range(match.first, match.stop))
                    span = words.span(text_id, match.first, match.stop)
                    selected.append(
                        (
                            UNKNOWN_LICENSE if is_unknown else self._names[template_id],
                            -coverage,
                            *span,
                        )
                    )
            results.append(sorted(selected, key=lambda match: match[2]))
        return results

    def _candidates(
        self, words: TokenizedTexts, thresholds: np.ndarray
    ) -> list[list[int]]:
        """Return (text ID, template ID, min diagonal, max diagonal) per run with enough hits."""
        fingerprints, letter_offsets = winnow(words)
        hits, postings = self._index.find(fingerprints)
        # A window's last position is inside its selected n-gram, so this word is in the right text.
        positions = words.at_letters(letter_offsets[hits])
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        template_ids, template_positions = self._postings[postings].T
        keys = np.stack(
            [
                positions - words.bounds[text_ids] - template_positions,
                template_ids,
                text_ids,
            ]
        )
        diagonals, template_ids, text_ids = keys[:, np.lexsort(keys)]

        is_run_start = run_start_mask(text_ids) | run_start_mask(template_ids)
        is_run_start[1:] |= np.diff(diagonals) > self._reaches[template_ids[1:]]
        starts = np.flatnonzero(is_run_start)
        ends = np.flatnonzero(np.roll(is_run_start, -1))
        # Editing a word also changes nearby fingerprints, so they match far less often than words.
        has_enough_hits = (
            ends - starts + 1 >= (self._sizes * thresholds)[template_ids[starts]] // 6
        )
        bands = diagonals[starts] - _ALIGNMENT_BAND, diagonals[ends] + _ALIGNMENT_BAND
        return np.column_stack([text_ids[starts], template_ids[starts], *bands])[
            has_enough_hits
        ].tolist()


def winnow(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the winnowing fingerprints and, for each, the offset of a letter that it covers."""
    ngram_hashes = rolling_hashes(words.letters().astype(np.uint64), GRAM)
    min_hashes = ngram_hashes[: max(len(ngram_hashes) - WINDOW + 1, 0)].copy()
    for shift in range(1, WINDOW):
        np.minimum(
            min_hashes, ngram_hashes[shift : shift + len(min_hashes)], out=min_hashes
        )
    window_starts = np.flatnonzero(run_start_mask(min_hashes))
    return min_hashes[window_starts], window_starts + (WINDOW - 1)


def align(
    pattern: Sequence[int], text: Sequence[int], low: int, high: int
) -> list[Alignment]:
    """Return Smith-Waterman local alignments within diagonals `low` to `high`, best first.

    Pattern word i can align with text word j only if low <= j - i <= high. Only the best alignment
    is returned for each start position in the text.
    """
    best_by_start = {}
    prev_row = {}
    empty_cell = (0, 0, 0)
    for i, symbol in enumerate(pattern):
        row = {}
        for j in range(max(i + low, 0), min(i + high + 1, len(text))):
            if text[j] == symbol:
                score, matched, start = prev_row.get(j - 1, (0, 0, j))
                cell = (score + _MATCH, matched + 1, start)
                if cell > best_by_start.get(start, empty_cell)[:3]:
                    best_by_start[start] = Alignment(*cell, j + 1)
                row[j] = cell
                continue
            score, matched, start = max(
                prev_row.get(j - 1, empty_cell),
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            )
            if score > _EDIT:
                row[j] = (score - _EDIT, matched, start)
        prev_row = row
    return sorted(best_by_start.values(), key=lambda match: (-match.score, match.first))


def _hash_bracketed_phrases(template_text: str) -> list[bytes]:
    return [
        split_words([phrase]).hashes.tobytes()
        for phrase in re.findall(r"\[([^]]*)]", template_text)
    ]


def _find_template_matches(
    pattern: list[int], text: np.ndarray, low: int, high: int, min_coverage: float
) -> Iterator[Alignment]:
    offset = max(low, 0)
    segment = text[offset : max(high + len(pattern), 0)].tolist()
    for match in align(pattern, segment, low - offset, high - offset):
        if match.matched >= min_coverage * len(pattern) - 1e-9:
            yield match._replace(first=offset + match.first, stop=offset + match.stop)
