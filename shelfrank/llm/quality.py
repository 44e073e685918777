"""Text quality scoring with a k-nearest-neighbour (kNN) vote in a latent semantic (LSA) space.

Each text has three groups of terms: words, character trigram shapes (`Aaa`, `a! `), and gaps
between repeated words. Terms are hashed, IDF-weighted and projected onto the top singular vectors
of a bounded labelled sample. The sample is broadcast for an exact kNN search per document.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from shelfrank.llm.support.arrays import GOLDEN_RATIO_64, mix64
from shelfrank.llm.support.batches import (
    add_text_columns,
    as_matrix,
    matrix_to_list_array,
)
from shelfrank.llm.support.tables import labelled_sample
from shelfrank.llm.support.words import TokenizedTexts, to_code_points, split_words

_WORD_BITS, _SHAPE_BITS, _GAP_CLASSES = 9, 8, 16
_NUM_TERMS = (1 << _WORD_BITS) + (1 << _SHAPE_BITS) + _GAP_CLASSES
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """The LSA projection matrix, plus the unit vectors and labels of the training sample."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    sample_size: int = 6000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the model on up to `sample_size` documents labelled as good (1) or bad (0).

    Null ids and labels are ignored. If an id has several labels, the maximum is used. Apart from
    the projection, the model stores at most `sample_size * dimensions` embedding values.
    """
    sample_df = labelled_sample(docs, labels, label_col, sample_size)
    features_df = add_text_columns(
        sample_df,
        lambda texts: [matrix_to_list_array(_build_term_matrix(texts))],
        "v array<float>",
    )
    table = features_df.drop("text").toArrow().sort_by("doc_id")
    if not len(table):
        return QualityModel(np.zeros((_NUM_TERMS, 0)), np.zeros((0, 0)), np.zeros(0))

    terms = as_matrix(table["v"])
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    _, eigenvectors = np.linalg.eigh((terms.T @ terms) * np.outer(idf, idf))
    top_components = eigenvectors[:, -min(dimensions, len(terms)) :]
    projection = (idf[:, None] * top_components).astype(np.float32)
    is_positive = table["label"].to_numpy() > 0
    return QualityModel(
        projection, _normalize_rows(terms @ projection), is_positive.astype(float)
    )


def score_quality(docs: DataFrame, model: QualityModel, k: int = 5) -> DataFrame:
    """Add `quality`, the cosine-weighted mean label of the nearest neighbours of each `text`.

    Uses the `k` most similar labelled documents, including ties. A text with no similar
    documents, such as a null or empty one, gets the mean training label, or 0.5 if there are no
    labels. Texts are never truncated, and each row is scored from its text alone. Empty input
    gives an empty result. An existing `quality` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[str]) -> list[np.ndarray]:
        vectors = embed_texts(texts, broadcast_model.value)
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        return [
            np.concatenate(
                [_knn_vote(block, broadcast_model.value, k) for block in blocks]
            )
        ]

    return add_text_columns(docs, score_batch, "quality double")


def embed_texts(texts: list[str], model: QualityModel) -> np.ndarray:
    return _normalize_rows(_build_term_matrix(texts) @ model.projection)


def _knn_vote(vectors: np.ndarray, model: QualityModel, k: int) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.vectors.T
    kth_index = max(len(model.labels) - k, 0)
    # The tolerance keeps identical neighbours tied despite floating-point rounding differences.
    threshold = np.partition(similarities, kth_index, axis=1)[:, [kth_index]] - 1e-6
    rows, neighbours = np.divmod(
        np.flatnonzero(similarities > np.maximum(threshold, 0)), len(model.labels)
    )
    weights = similarities[rows, neighbours].astype(float)
    total_weight = np.bincount(rows, weights, len(vectors))
    positive_weight = np.bincount(
        rows, weights * model.labels[neighbours], len(vectors)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(vectors), model.labels.mean()),
        where=total_weight > 0,
    )


def _build_term_matrix(texts: list[str]) -> np.ndarray:
    """Return square-root term counts, L2-normalized per group to weight the three groups equally."""
    words = split_words(texts)
    term_groups = [
        (
            words.text_of,
            (words.hashes >> (64 - _WORD_BITS)).view(np.int64),
            1 << _WORD_BITS,
        ),
        (*_extract_shape_terms(texts), 1 << _SHAPE_BITS),
        (words.text_of, _extract_gap_terms(words), _GAP_CLASSES),
    ]
    group_counts = (
        np.bincount(
            text_ids * num_buckets + term_ids, minlength=len(texts) * num_buckets
        ).reshape(-1, num_buckets)
        for text_ids, term_ids, num_buckets in term_groups
    )
    return np.hstack(
        [_normalize_rows(np.sqrt(counts)) for counts in group_counts], dtype=np.float32
    )


def _extract_shape_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's text index and the hash of the shape trigram centred on it."""
    code_points, starts = to_code_points(texts)
    shapes = _build_shape_table().take(code_points)
    trigram_hashes = (shapes[:-2] * np.uint32(31) + shapes[1:-1]) * np.uint32(
        31
    ) + shapes[2:]
    term_ids = np.delete(trigram_hashes >> (32 - _SHAPE_BITS), starts[1:-1] - 2)
    return np.repeat(np.arange(len(texts)), np.diff(starts) - 1), term_ids


def _extract_gap_terms(words: TokenizedTexts) -> np.ndarray:
    """Return the bit length of each word's gap since it last occurred in its text, or 0 if new."""
    keys = words.hashes + words.text_of.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    index_bits = len(keys).bit_length()
    sorted_keys = np.sort(
        (keys >> index_bits << index_bits) | np.arange(len(keys), dtype=np.uint64)
    )
    deltas = np.diff(sorted_keys)
    repeat_indices = np.flatnonzero(np.diff(sorted_keys >> index_bits) == 0)
    gaps = np.zeros(len(keys), np.int64)
    gaps[sorted_keys[repeat_indices + 1] & ((1 << index_bits) - 1)] = np.frexp(
        deltas[repeat_indices]
    )[1]
    return np.minimum(gaps, _GAP_CLASSES - 1)


@cache
def _build_shape_table() -> np.ndarray:
    """Map each code point to a hash of its shape: `A`, `a`, `0`, or else the character itself."""
    shape_by_category = {"Lu": "A", "Ll": "a", "Lo": "a", "Nd": "0"}
    characters = map(chr, range(sys.maxunicode + 1))
    shapes = (
        ord(shape_by_category.get(unicodedata.category(c), c)) for c in characters
    )
    return mix64(np.fromiter(shapes, np.uint64)).astype(np.uint32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
