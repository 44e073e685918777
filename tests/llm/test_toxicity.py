"""Test ordinal regression and the toxicity model's held-out accuracy on synthetic toxic text."""

import random

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.ordinal import (
    SparseMatrix,
    exceedance_probabilities,
    fit_ordinal,
    make_ordinal_objective,
)
from shelfrank.llm.support.words import split_words
from shelfrank.llm.toxicity import fit_toxicity, score_toxicity
from shelfrank.sources.literal import literal_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

INSULTS = {
    1: ["dullard", "nitwit"],
    2: ["scoundrel", "wretch"],
    3: ["vermin", "parasite"],
}
LABELS_DDL = "doc_id bigint, level int"


def make_graded_text(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS.get(doc_id % 4, [""]), k=2)
    return " ".join([make_text(doc_id, 30), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [*((n, make_graded_text(n)) for n in range(400)), *edge_case_rows()]
    )
    grades = [
        *((n, n % 4) for n in range(400)),
        (-1, 0),
        (-2, None),
        (-4, -3),
        (None, 3),
    ]
    labels = literal_table(spark, grades, LABELS_DDL)
    return fit_toxicity(
        with_clashing_columns(docs), with_clashing_columns(labels), "level"
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, 0.5, 0.0]
    thresholds = [-0.5, 1.0, 3.0]
    dense = rng.poisson(0.5, (20_000, 3)).astype(float)
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    fitted_weights, fitted_thresholds = fit_ordinal(features, grades)
    assert fitted_weights == pytest.approx(weights, abs=0.08)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.08)
    assert (
        np.diff(exceedance_probabilities(features @ fitted_weights, fitted_thresholds))
        < 0
    ).all()


def test_predicts_grades_for_held_out_texts(spark, model):
    scored = score_toxicity(
        make_documents(spark, [(n, make_graded_text(n)) for n in range(400, 480)]),
        model,
    )
    for row in scored.collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.severity == pytest.approx(row.grade, abs=0.4)


def test_term_density_separates_toxic_from_long_clean_texts(spark):
    def build_text(doc_id: int) -> str:
        length, word = [(10, "swine"), (1500, "swine"), (10, ""), (1500, "")][
            min(doc_id % 8, 3)
        ]
        return f"{make_text(doc_id, length)} {word}"

    docs = make_documents(spark, [(n, build_text(n)) for n in range(320)])
    labels = literal_table(
        spark, [(n, int(n % 8 == 0)) for n in range(240)], LABELS_DDL
    )
    scored = score_toxicity(
        docs.filter("doc_id >= 240"), fit_toxicity(docs, labels, "level")
    )
    assert_same_rows(
        scored.select("doc_id", "toxic"), [(n, n % 8 == 0) for n in range(240, 320)]
    )


def test_scores_edge_cases_and_replaces_conflicting_columns(spark, model):
    docs = with_clashing_columns(
        make_documents(spark, edge_case_rows("VERMIN, parasites!"))
    )
    scored = score_toxicity(docs, model)
    expected = [(n, n == -6, "mine") for n, _ in edge_case_rows()]
    assert_same_rows(scored.select("doc_id", "toxic", "label"), expected)
    assert score_toxicity(docs.filter("false"), model).isEmpty()


@pytest.mark.parametrize("grades, expected", [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_predicts_constant_with_fewer_than_two_grades(spark, grades, expected):
    docs = make_documents(spark, [(1, "vermin"), (2, None)])
    fitted = fit_toxicity(
        docs, literal_table(spark, grades, LABELS_DDL), "level", refine=True
    )
    scored = score_toxicity(docs, fitted).select("severity", "grade", "toxic")
    assert_same_rows(scored, [(float(expected), expected, expected > 0)] * 2)


def test_detects_held_out_toxic_documents_with_refined_binary_labels(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    fitted = fit_toxicity(docs, labels.filter("doc_id % 4 != 0"), "toxic", refine=True)
    assert list(fitted.grades) == [0, 1, 2, 3]
    true_labels = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    pairs = collect_rows(
        score_toxicity(docs, fitted)
        .join(true_labels, "doc_id")
        .select("truth", "toxic")
    )
    assert pairs.count((False, True)) == 0
    assert pairs.count((True, True)) > pairs.count((True, False))


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.diff(1 / (1 + np.exp(scores[:, None] - thresholds)), prepend=0, append=1)


def test_loss_and_gradient_match_dense_reference():
    rng = np.random.default_rng(2)
    dense = rng.poisson(0.4, (60, 5)).astype(float)
    grades = np.arange(60) % 4

    def loss(parameters: np.ndarray) -> float:
        weights = parameters[:5]
        likelihoods = grade_probabilities(dense @ weights, np.cumsum(parameters[5:]))[
            np.arange(60), grades
        ]
        return (
            -np.log(likelihoods).sum() + 0.5 * weights.sum() + 0.1 * weights @ weights
        )

    features = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    for point in rng.uniform(0.1, 1.5, (10, 8)):
        value, gradient = make_ordinal_objective(
            features, grades, lasso=0.5, ridge=0.2
        )(point)
        numerical_gradient = [
            (loss(point + step) - loss(point - step)) / 2e-6
            for step in 1e-6 * np.eye(8)
        ]
        assert value == pytest.approx(loss(point)) and gradient == pytest.approx(
            numerical_gradient, abs=1e-5
        )


def test_expected_severity_matches_dense_reference(spark, model):
    def extract_features(text: str) -> np.ndarray:
        tokens = [split_words([word]) for word in words_of(text)]
        terms = [
            [token.hashes[0], token.stems(4)[0], token.stems(6)[0]] for token in tokens
        ]
        counts = (np.ravel(terms)[:, None] == model.terms).sum(axis=0)
        log_counts = (counts > 0) * (1 + np.log(counts.clip(1)))
        return np.column_stack([log_counts, counts / (counts + len(tokens) / 100)])

    texts = [f"{make_graded_text(n)} {'verminous ' * (n % 3)}" for n in range(500, 512)]
    scores = np.array(
        [(extract_features(text) * model.weights).sum() for text in texts]
    )
    expected = grade_probabilities(scores, model.thresholds) @ model.grades
    scored = score_toxicity(make_documents(spark, enumerate(texts)), model)
    assert_same_rows(scored.select("doc_id", "severity"), enumerate(expected.tolist()))


def test_keeps_large_vocabulary_and_assigns_one_grade_to_tied_toxic_texts(spark):
    toxic_text = " ".join(f"{index}x" for index in range(2500))
    rows = [(n, f"{make_text(n, 10)} {toxic_text * (n < 12)}") for n in range(60)]
    labels = literal_table(spark, [(n, int(n < 12)) for n in range(60)], LABELS_DDL)
    fitted = fit_toxicity(make_documents(spark, rows), labels, "level", refine=True)
    assert len(fitted.terms) >= 2500 and list(fitted.grades) == [0, 1]
