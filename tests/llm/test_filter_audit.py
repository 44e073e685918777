"""Test the filter audit against a reference that applies the filters in every order."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.filter_audit import (
    audit_filters,
    positional_popcount,
    with_duplicate_flag,
)
from shelfrank.sources.literal import literal_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_text,
    with_clashing_columns,
    write_table,
)
from tests.support import assert_same_rows, assert_scalable_plan, collect_rows

LABELS_DDL = "doc_id bigint, quality int, toxic int"


def apply_filter_permutations(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} for column in (1, 2)
    )
    ids_by_text = defaultdict(list)
    docs_by_source = defaultdict(list)
    for doc_id, text, _ in docs:
        ids_by_text[text or ""] += [doc_id] if doc_id is not None else []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text),
            doc_id is not None and min(ids_by_text[text]) < doc_id,
        )
        docs_by_source[source or ""].append(
            (doc_id, {f for f, failed in zip("ABCDE", failures) if failed})
        )

    result = []
    for source_name, source_docs in docs_by_source.items():
        rows, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, filter_name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_name in failed
                ]
                remaining = [doc for doc in remaining if filter_name not in doc[1]]
                shapley[filter_name] += len(removed_ids)
                n_redundant = sum(
                    filter_name in failed for _, failed in source_docs
                ) - len(removed_ids)
                n_exclusive = sum(failed == {filter_name} for _, failed in source_docs)
                removed_per_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (quality_ids, toxic_ids)
                )
                rows.append(
                    (
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_exclusive,
                        *removed_per_label,
                    )
                )
        result += [(source_name, *row, shapley[row[0][row[1] - 1]]) for row in rows]
    return result


def assert_audit_matches_reference(spark, data_dir: str) -> None:
    docs = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    labels = queries.read_table(spark, data_dir, "labels").select(
        "doc_id", "quality", "toxic"
    )
    audit_df = queries.filter_interactions(spark, data_dir)
    assert_same_rows(
        audit_df, apply_filter_permutations(collect_rows(docs), collect_rows(labels))
    )
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_scalable_plan(audit_df)


@given(
    st.lists(st.sampled_from([0, 2**32 - 1]) | st.integers(0, 2**32 - 1), max_size=300)
)
def test_positional_popcount_matches_naive_count(words):
    counts = positional_popcount(np.array([words], np.uint32))
    assert counts.tolist() == [
        [sum(word >> bit & 1 for word in words) for bit in range(32)]
    ]


def test_audit_matches_reference_on_sample_corpus(spark, medium_dir):
    assert_audit_matches_reference(spark, medium_dir)


def test_audit_handles_edge_cases_and_threshold_boundaries(
    spark, like_a_cluster, tmp_path
):
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        " ".join(unique_words[:49]),
        "\t\n\v\f\r".join(unique_words[:50]),
        " ".join(unique_words),
        " ".join(unique_words[:65] + ["w0"] * 35),
        " ".join(unique_words[:64] + ["w0"] * 36),
        "A" + "\U0001f45f" * 19,
        "A" + "\U0001f45f" * 18,
        "É" * 9,
        *(f"{make_text(1)} {symbol}" for symbol in "#$%&*|@"),
        *["SALE #1 SALE SALE"] * 40,
    ]
    rows = [(n, text, ["hot", "", None][n % 3]) for n, text in enumerate(texts)]
    write_table(
        tmp_path,
        "documents",
        with_clashing_columns(make_documents(spark, rows + edge_case_rows())),
    )
    labels = [
        (0, 1, 1),
        (0, 1, 0),
        (4, None, 1),
        (20, 1, None),
        (-1, 1, 0),
        (999, 1, 1),
    ]
    data_dir = write_table(tmp_path, "labels", literal_table(spark, labels, LABELS_DDL))
    assert_audit_matches_reference(spark, data_dir)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "documents", make_documents(spark, []))
    data_dir = write_table(tmp_path, "labels", literal_table(spark, [], LABELS_DDL))
    assert_audit_matches_reference(spark, data_dir)


def test_audit_handles_fewer_filters_null_conditions_and_null_group_key(spark):
    df = literal_table(
        spark, [(None, n) for n in (1, 2, 3, 6, None)], "part string, n int"
    )
    failure_conditions = {"even": F.expr("n % 2 = 0"), "large": F.expr("n > 2")}
    assert_same_rows(
        audit_filters(df, failure_conditions, F.col("part")),
        [
            (None, ["even", "large"], 1, "even", 3, 2, 0, 1, 3),
            (None, ["even", "large"], 2, "large", 2, 1, 1, 1, 3),
            (None, ["large", "even"], 1, "large", 3, 2, 0, 1, 3),
            (None, ["large", "even"], 2, "even", 2, 1, 1, 1, 3),
        ],
    )
    with pytest.raises(ValueError, match="1 to 5"):
        audit_filters(df, dict.fromkeys("abcdef", F.lit(True)), F.col("part"))


def test_duplicate_flag_overwrites_existing_column(spark):
    df = spark.range(3).selectExpr(
        "id AS doc_id", "id % 2 AS digest", "'mine' AS copy", "7 AS n"
    )
    assert_same_rows(
        with_duplicate_flag(df), [(0, 0, 7, False), (1, 1, 7, False), (2, 0, 7, True)]
    )
