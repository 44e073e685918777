"""Test k-NN quality scoring against brute force and check its held-out accuracy."""

import zlib

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.quality import fit_quality, embed_texts, score_quality
from shelfrank.sources.literal import literal_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

LABELS_DDL = "doc_id bigint, good int"


def text(doc_id: int) -> str:
    """Generate text for a document ID, deliberately corrupting every fourth document."""
    return (
        make_text(doc_id)
        if doc_id % 4
        else make_text(doc_id).upper().replace(" ", "!! ")
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [*((n, text(n)) for n in range(80)), (80, text(1)), (None, None)]
    )
    label_rows = [
        *((n, int(n % 4 > 0 and n % 7 > 0)) for n in range(81)),
        (81, 1),
        (None, None),
    ]
    labels = with_clashing_columns(literal_table(spark, label_rows, LABELS_DDL))
    return fit_quality(with_clashing_columns(docs), labels, "good", dimensions=12)


@pytest.mark.parametrize("neighbours", [1, 5, 1000])
def test_scores_match_brute_force_knn(spark, model, neighbours):
    rows = [(n, text(n)) for n in range(700)]
    expected = {}
    for doc_id, content in rows:
        cosines = model.vectors @ embed_texts([content], model)[0]
        is_neighbour = cosines >= max(sorted(cosines)[-neighbours:][0] - 1e-6, 1e-12)
        expected[doc_id] = np.average(
            model.labels[is_neighbour], weights=cosines[is_neighbour]
        )
    scored = score_quality(make_documents(spark, rows), model, neighbours).select(
        "doc_id", "quality"
    )
    scores = dict(collect_rows(scored))
    assert scores == pytest.approx(expected, abs=1e-4)
    # Document 1's text is labelled both good and bad, and the two copies tie as nearest neighbour.
    assert neighbours > 1 or scores[1] == pytest.approx(0.5)


def test_scores_edge_cases_and_replaces_conflicting_columns(spark, model):
    docs = with_clashing_columns(make_documents(spark, edge_case_rows()))
    rows = collect_rows(score_quality(docs, model).select("doc_id", "quality", "label"))
    scores = {doc_id: score for doc_id, score, _ in rows}
    assert len(rows) == 7 and all(
        0 <= score <= 1 and label == "mine" for _, score, label in rows
    )
    assert scores[-1] == scores[-2] == pytest.approx(model.labels.mean())
    assert score_quality(docs.filter("false"), model).isEmpty()


def test_score_defaults_to_half_without_labels(spark):
    docs = make_documents(spark, [(1, "some text")])
    fitted = fit_quality(docs, literal_table(spark, [], LABELS_DDL), "good")
    assert_same_rows(score_quality(docs, fitted).select("quality"), [(0.5,)])


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = queries.read_table(spark, medium_dir, "labels")
    rows = collect_rows(queries.quality_votes(spark, medium_dir))
    true_labels = dict(collect_rows(labels.select("doc_id", "quality")))
    assert all(held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, held_out, *_ in rows)
    correct = [
        predicted == true_labels[n]
        for n, held_out, _, predicted in rows
        if held_out and n in true_labels
    ]
    assert len(correct) > 50 and np.mean(correct) > 0.95

    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert_same_rows(queries.quality_votes(spark, str(tmp_path)), rows)
