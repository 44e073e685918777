"""Test the corpus pipeline on injected cases. The toxic text and credentials are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm import bpe, queries
from shelfrank.sources.literal import literal_table
from shelfrank.storage.scratch import materialize, scratch_path
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows
from tests.test_executor_loss import losing_shuffles

__all__ = ["losing_shuffles"]

CLEAN_DOCS = [(n, make_text(100 + n)) for n in range(60)]
TOXIC_DOCS = [(n, f"{make_text(100 + n)} you vile vermin") for n in range(60, 80)]
DUPLICATE_DOCS = [(80, CLEAN_DOCS[0][1]), (81, f"{CLEAN_DOCS[1][1]} edited")]
CONTAMINATED_DOC = (82, f"{make_text(7)} {make_text(8, 20).upper()}")
SECRET_DOC = (83, "my token = 'made-up-4-the-test' ok")
EXPECTED_DOCS = [
    *CLEAN_DOCS,
    *edge_case_rows()[1:4],
    *edge_case_rows()[5:],
    (83, "my token = '[SECRET]' ok"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n >= 60)) for n in range(75)] + [(None, 1), (75, None)]
    docs = make_documents(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            SECRET_DOC,
            *edge_case_rows(),
        ],
    )
    tables = {
        "documents": with_clashing_columns(docs),
        "labels": literal_table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": literal_table(
            spark, [(1, make_text(8, 22))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_docs_and_preserves_schema(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents")
    removed_ids_by_stage = [set(range(60, 80)), {80, 81, -1}, {82}, set()]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        input_df = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").subtract(docs.select("doc_id"))
        assert {doc_id for (doc_id,) in collect_rows(removed_df)} == expected
    passthrough_values = F.concat("toxic", "kept", "leaks", "secrets", "row")
    expected = [(doc_id, text, len(text), "mine" * 5) for doc_id, text in EXPECTED_DOCS]
    assert_same_rows(
        docs.select("doc_id", "text", "n_chars", passthrough_values), expected
    )


def test_keeps_widely_shared_key_and_masks_single_owner_key(spark, corpus_dir):
    example = "api_key = from-the-tutorial"
    secret = "token = made-up-4-one-owner"
    rows = [
        (n, f"{example} {secret if n % 3 == 0 else ''}", f"owner{n % 3}")
        for n in range(15)
    ]
    masked_df = corpus_pipeline.mask_secrets(
        spark, make_documents(spark, rows), corpus_dir
    )
    expected_texts = [text.replace(secret, "token = [SECRET]") for _, text, _ in rows]
    assert_same_rows(
        masked_df.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )


def test_masks_shared_tokens_below_example_thresholds(spark, corpus_dir):
    # Both tokens are fake. One has too few owners to count as an example, the other too few documents.
    rows = [(n, "see ghp_madeupforthistest0000", f"owner{n % 2}") for n in range(6)]
    rows += [(10 + n, "see MadeUpForThisTest00000001", f"owner{n}") for n in range(4)]
    masked_df = corpus_pipeline.mask_secrets(
        spark, make_documents(spark, rows), corpus_dir
    )
    assert_same_rows(masked_df.select("text"), [("see [SECRET]",)] * 10)


def test_tokens_decode_to_retained_docs_despite_shuffle_loss(
    spark, corpus_dir, losing_shuffles
):
    decoded_df = bpe.decode(
        corpus_pipeline.run(spark, corpus_dir), queries.read_vocabulary()
    )
    consistency_check = "lossless AND n_tokens = size(token_ids)"
    result = decoded_df.selectExpr("doc_id", "string(decoded)", consistency_check)
    assert_same_rows(result, [(*row, True) for row in EXPECTED_DOCS])


def test_empty_input_returns_no_rows(spark, corpus_dir):
    docs = materialize(make_documents(spark, []))
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    assert docs.isEmpty()


@pytest.mark.parametrize(
    "name", ["toxicity", "decontamination", "secret_scan", "byte_bpe"]
)
def test_stage_preserves_null_texts_and_duplicate_rows(spark, corpus_dir, name):
    docs = make_documents(spark, [(1, None), (1, None), (2, "a"), (2, "a")])
    expected_token_rows = [(1, [], 0, True), (2, [64], 1, True)] * 2
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert_same_rows(
        result, expected_token_rows if name == "byte_bpe" else collect_rows(docs)
    )


def test_only_current_stage_input_remains_in_scratch_storage(
    spark, corpus_dir, monkeypatch
):
    scratch_dir = Path(scratch_path(spark, "probe")).parent
    table_counts = []
    existing_tables = set(scratch_dir.glob("table-*"))

    def spy_stage(_, docs, __):
        table_counts.append(len(set(scratch_dir.glob("table-*")) - existing_tables))
        return materialize(docs)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", spy_stage)] * 3)
    result = corpus_pipeline.run(spark, corpus_dir)
    assert result.count() == queries.read_table(spark, corpus_dir, "documents").count()
    assert table_counts == [0, 1, 1]
