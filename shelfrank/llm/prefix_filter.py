"""Exact prefix filtering to find match candidates in large groups of similar documents.

Shingles are ordered globally, rarest first. Any shingle that precedes the first one shared by two
documents is unshared. A document's slack at a shingle is the weight of the preceding shingles
divided by the remaining weight. Similarity is at most 1 / (1 + slack_a + slack_b), so two documents
can only match through a shingle at which their slacks sum to at most 1 / threshold - 1.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.probminhash import build_shingle_bags_batched
from shelfrank.llm.support.arrays import offsets
from shelfrank.llm.support.batches import map_cogroups, map_groups, to_str_list
from shelfrank.llm.support.parcels import SHUFFLE_BLOCK_DDL, unpack_numbers
from shelfrank.llm.support.totals import KeyTotals
from shelfrank.operators.joins import lookup_join

_PREFIXES_DDL = (
    "doc_id bigint, class_id bigint, size bigint, shingle bigint, slack double"
)
_FAN_OUT = 2048


def build_prefix_index(
    texts: DataFrame, num_groups: int, width: int, threshold: float
) -> DataFrame:
    """Return one row per document and prefix `shingle`, with the document's `slack` at it.

    `texts` has `doc_id`, `class_id`, `size` and `text`, and is partitioned by `route` into
    `num_groups` groups.
    """
    totals = KeyTotals(num_groups, num_groups, _FAN_OUT)
    counts = map_groups(
        texts,
        ["route"],
        partial(_emit_shingle_counts, totals, width),
        SHUFFLE_BLOCK_DDL,
    )
    extract_prefixes = partial(_extract_prefixes, width, _mismatch_budget(threshold))
    return map_cogroups(
        texts, totals.answers(counts), ["route"], extract_prefixes, _PREFIXES_DDL
    )


def group_prefix_candidates(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Group candidates so that any two matching documents from different clusters share a group.

    Returns `first` (the group key), `doc_id`, `class_id` and `size`. For each shingle, `first` is
    the document with the lowest slack. The other members are the documents that could match it or,
    if already in its cluster, could match the lowest-slack document of another cluster.
    """
    budget = _mismatch_budget(threshold)
    best_per_cluster = prefixes.groupBy("shingle", "class_id").agg(
        F.min("slack").alias("slack"), F.expr("min((slack, doc_id)).doc_id AS doc_id")
    )
    leaders = (
        best_per_cluster.groupBy("shingle")
        .agg(
            F.expr("min((slack, class_id, doc_id)) AS leader"),
            F.count("*").alias("classes"),
        )
        .filter(f"classes > 1 AND 2 * leader.slack <= {budget}")
    )
    candidate_shingles = (
        lookup_join(best_per_cluster, leaders, ["shingle"], "inner")
        .filter(f"class_id != leader.class_id AND slack + leader.slack <= {budget}")
        .groupBy("shingle")
        .agg(F.min("leader").alias("leader"), F.min("slack").alias("rival"))
    )
    return (
        lookup_join(prefixes, candidate_shingles, ["shingle"], "inner")
        .filter(
            f"slack + if(class_id = leader.class_id, rival, leader.slack) <= {budget}"
        )
        .selectExpr("leader.doc_id AS first", "doc_id", "class_id", "size")
        .distinct()
    )


def _mismatch_budget(threshold: float) -> float:
    return 1 / threshold - 1 + 1e-7


def _emit_shingle_counts(totals: KeyTotals, width: int, group: pa.Table) -> list:
    shingles = np.concatenate(
        [
            bag.shingles
            for bag in build_shingle_bags_batched(to_str_list(group["text"]), width)
        ]
    )
    return totals.report(
        group["route"][0].as_py(), *np.unique(shingles, return_counts=True)
    )


def _extract_prefixes(
    width: int, budget: float, group: pa.Table, answer: pa.Table
) -> list:
    bags = build_shingle_bags_batched(to_str_list(group["text"]), width)
    _, inverse = np.unique(
        np.concatenate([bag.shingles for bag in bags]), return_inverse=True
    )
    doc_freqs = unpack_numbers(answer["totals"][0].as_py())[0][inverse]
    shingles, slacks = [], []
    for bag, freqs in zip(
        bags, np.split(doc_freqs, offsets([len(bag.weights) for bag in bags])[1:])
    ):
        order = np.argsort(freqs, kind="stable")
        prefix_weights = np.cumsum(bag.weights[order]) - bag.weights[order]
        slack = prefix_weights / (bag.weights.sum() - prefix_weights)
        is_candidate = (slack <= budget) & (freqs[order] > 1)
        shingles.append(bag.shingles[order[is_candidate]])
        slacks.append(slack[is_candidate])
    rows = np.repeat(np.arange(len(bags)), list(map(len, slacks)))
    doc_columns = (
        group[column].take(rows) for column in ("doc_id", "class_id", "size")
    )
    return [
        *doc_columns,
        np.concatenate(shingles).view(np.int64),
        np.concatenate(slacks),
    ]
