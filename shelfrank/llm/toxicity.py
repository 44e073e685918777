"""Toxicity scoring with an ordinal regression that predicts a text's severity from its terms.

Terms are words and their prefixes, which act as stems. Fitting uses a bounded sample of graded
documents. Spark counts the sample's terms and selects those associated with toxicity; only their
sparse counts are collected to the driver. Scoring uses the full text of every document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from shelfrank.llm.support.arrays import InvertedIndex, offsets
from shelfrank.llm.support.batches import add_text_columns, list_array
from shelfrank.llm.support.tables import labelled_sample
from shelfrank.llm.support.words import TokenizedTexts, split_words
from shelfrank.storage.scratch import materialize

# Likelihood-ratio test threshold. A term independent of the grades exceeds it with p = 1/20,000.
_MIN_EVIDENCE = 15.0
_STEM_LETTERS = (4, 6)
# The density feature reaches half its maximum at one occurrence per this many words.
_HALF_DENSITY_WORDS = 100
_COUNTS_DDL = "terms array<int>, counts array<int>, length bigint"


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with two weights per hashed term and thresholds between consecutive grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    refine: bool = False,
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Fit a model on up to `sample_size` labelled documents. Grade 0 is clean; higher is more toxic.

    The features are the log counts and densities of the terms significantly associated with
    toxicity in the sample. For binary labels, `refine` regrades the flagged documents as 1, 2 or 3
    by the tertile of their score under an initial fit, then refits. Ties at a tertile boundary
    all get the lower grade.

    Null IDs and grades are dropped, negative grades are clamped to 0, and identical texts are
    deduplicated, keeping the highest grade. If the sample has a single grade, the model always
    predicts it; if the sample is empty, it predicts 0.
    """
    sample = materialize(
        labelled_sample(docs, labels, grade_col, sample_size)
        .groupBy("text")
        .agg(
            F.greatest(F.max("label"), F.lit(0)).alias("grade"),
            F.min("doc_id").alias("doc_id"),
        )
    )
    terms = _select_toxic_terms(sample)
    term_counts = add_text_columns(
        sample, partial(_term_count_arrays, InvertedIndex(terms)), _COUNTS_DDL
    )
    table = term_counts.drop("text").toArrow().sort_by("doc_id")
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy()
    )
    columns, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    features = _build_features(
        rows, columns, counts, table["length"].to_numpy(), len(terms)
    )

    observed_grades = table["grade"].to_numpy()
    grades, levels = np.unique(observed_grades, return_inverse=True)
    weights, thresholds = fit_ordinal(features, levels)
    if refine and weights.any():
        scores = features @ weights
        is_flagged = observed_grades > 0
        tertiles = np.searchsorted(
            np.quantile(scores[is_flagged], [1 / 3, 2 / 3]), scores
        )
        grades, levels = np.unique(is_flagged * (1 + tertiles), return_inverse=True)
        weights, thresholds = fit_ordinal(features, levels)
    weights = weights.reshape(len(terms), 2)
    is_nonzero = weights.any(axis=1)
    return ToxicityModel(
        terms[is_nonzero],
        weights[is_nonzero],
        thresholds,
        grades if len(grades) else [0],
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Score the `text` column, adding `severity`, `grade`, `toxic_chance` and `toxic`.

    These are the expected grade, the median grade, the probability of a grade above 0, and whether
    that probability is at least `cutoff`. Null or empty texts score as having no toxic terms.
    Texts are never truncated, and each row is scored independently, regardless of its ID. Empty
    input gives an empty result. Existing columns with these four names are overwritten.
    """
    index = InvertedIndex(model.terms)
    grades = np.asarray(model.grades)

    def score_batch(texts: list[str]) -> list[np.ndarray]:
        features = _build_features(*_term_counts(index, texts), len(model.terms))
        exceedance = exceedance_probabilities(
            features @ model.weights.ravel(), model.thresholds
        )
        toxic_prob = (
            np.ones(len(texts)) if grades[0] > 0 else exceedance[:, :1].sum(axis=1)
        )
        severity = grades[0] + exceedance @ np.diff(grades)
        return [
            severity,
            grades[(exceedance >= 0.5).sum(axis=1)],
            toxic_prob,
            toxic_prob >= cutoff,
        ]

    schema = "severity double, grade int, toxic_chance double, toxic boolean"
    return add_text_columns(docs, score_batch, schema)


def _select_toxic_terms(sample: DataFrame) -> np.ndarray:
    """Return the hashes of terms whose documents are toxic significantly more often than average."""
    base_rate = sample.agg(F.avg((F.col("grade") > 0).cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.uint64)
    g_statistic = F.expr(
        f"2 * (toxic * ln(toxic / (n * {base_rate}D))"
        f" + coalesce((n - toxic) * ln((n - toxic) / (n * {1 - base_rate}D)), 0))"
    )
    significant_terms = (
        add_text_columns(sample, _distinct_terms, "terms array<bigint>")
        .select("grade", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.count_if(F.col("grade") > 0).alias("toxic"))
        .filter(
            (F.col("toxic") > base_rate * F.col("n")) & (g_statistic >= _MIN_EVIDENCE)
        )
    )
    return np.sort(
        significant_terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Return one row per word, containing the word hash followed by its stem hashes."""
    return np.column_stack([words.hashes, *map(words.stems, _STEM_LETTERS)])


def _distinct_terms(texts: list[str]) -> list[pa.Array]:
    words = split_words(texts)
    terms_by_text = np.split(_hash_terms(words).view(np.int64), words.bounds[1:-1])
    distinct = [np.unique_counts(terms).values for terms in terms_by_text]
    return [
        list_array(
            np.concatenate(distinct), offsets([len(terms) for terms in distinct])
        )
    ]


def _term_counts(index: InvertedIndex, texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return term counts in COO format (text index, term index, count) and each text's word count."""
    words = split_words(texts)
    terms = _hash_terms(words)
    positions, term_ids = index.find(terms.ravel())
    pair_keys, counts = np.unique_counts(
        (words.text_of[positions // terms.shape[1]] << 32) | term_ids
    )
    return pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts, np.diff(words.bounds)


def _term_count_arrays(index: InvertedIndex, texts: list[str]) -> list:
    rows, columns, counts, lengths = _term_counts(index, texts)
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [list_array(columns, bounds), list_array(counts, bounds), lengths]


def _build_features(
    rows: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
    num_terms: int,
) -> SparseMatrix:
    """Build two features per term: log count, which benign text cannot dilute, and density.

    Density handles terms that occur by chance in long clean texts. It is always smaller than the
    log count, so regularization favours the count when both are equally informative.
    """
    density = counts / (counts + lengths[rows] / _HALF_DENSITY_WORDS)
    feature_indices = np.concatenate([2 * columns, 2 * columns + 1])
    values = np.concatenate([1 + np.log(counts), density])
    return SparseMatrix(
        np.tile(rows, 2), feature_indices, values, (len(lengths), 2 * num_terms)
    )
