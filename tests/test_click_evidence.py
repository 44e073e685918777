"""Test counterfactual gains against hand-computed values, and neighbours against brute force."""

import random
from collections import defaultdict

import pytest

from shelfrank.evaluation.counterfactual import (
    estimate_click_gains,
    summarize_click_gains,
)
from shelfrank.operators import neighbours
from shelfrank.schema import CLICKS, SEARCHES
from shelfrank.sources.literal import literal_table
from tests.support import assert_same_rows, make_table

MEMBERS_DDL = "node bigint, group bigint"


def brute_force_neighbours(rows: list[tuple], k: int) -> list[tuple]:
    groups_by_node, result = defaultdict(set), []
    for node, group in rows:
        groups_by_node[node].add(group)
    for node, node_groups in groups_by_node.items():
        scored = [
            (
                -overlap / (len(node_groups) + len(other_groups) - overlap),
                other,
                overlap,
            )
            for other, other_groups in groups_by_node.items()
            if other != node and (overlap := len(node_groups & other_groups)) > 1
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        result += [
            (node, rank, other, overlap, -score)
            for rank, (score, other, overlap) in top_k
        ]
    return result


def test_clicks_are_weighted_by_examination_propensity_ratio(spark):
    result_lists = [(1, "7,7,8,9"), (2, "7,8"), (3, "7,8")]
    searches = make_table(
        spark, SEARCHES, [(n, 1, 1, None, "hat", ids, True) for n, ids in result_lists]
    )
    clicks = make_table(
        spark, CLICKS, [(1, 0, 9), (1, 5, 9), (1, 0, 7), (2, 0, 8), (3, 0, 9)]
    )
    ranks = [
        (1, 9, 1),
        (1, 7, 2),
        (1, 8, 3),
        (2, 7, 1),
        (2, 8, 2),
        (3, 8, 1),
        (3, 7, 2),
    ]
    ranked = literal_table(
        spark, ranks, "query_id bigint, item_id bigint, new_rank int"
    )
    propensities = literal_table(
        spark, enumerate([0.8, 0.4, 0.2]), "position int, examination double"
    )
    gains = estimate_click_gains({"new": ranked}, searches, clicks, propensities)
    assert_same_rows(
        gains.drop("ranking"), [(1, 2, 4.5, 2.5), (2, 1, 1.0, 0.0), (3, 0, 0.0, 0.0)]
    )
    expected = [("new", 3, 3, 5.5, 2.5 / 3, 2.5 / 3), ("none", 0, 0, 0.0, None, None)]
    assert_same_rows(summarize_click_gains(gains, ["new", "none"]), expected)


@pytest.mark.parametrize("small_group", [1, 8])
def test_nearest_neighbours_match_brute_force(spark, like_a_cluster, small_group):
    rng = random.Random(small_group)
    sizes = [*(rng.randint(1, 8) for _ in range(80)), 30, 30, 60, 110, 120]
    rows = [
        (node, n)
        for n, size in enumerate(sizes)
        for node in rng.sample(range(150), size)
    ]
    nearest = neighbours.nearest_by_groups(
        literal_table(spark, rows, MEMBERS_DDL), 3, small_group
    )
    assert_same_rows(nearest, brute_force_neighbours(rows, 3))


def test_bot_traffic_generates_few_candidate_pairs(spark, monkeypatch):
    pairs_per_call = []
    original_pair_counts = neighbours._pair_counts

    def spy_pair_counts(*args):
        pairs = original_pair_counts(*args)
        pairs_per_call.append(pairs.count())
        return pairs

    monkeypatch.setattr(neighbours, "_pair_counts", spy_pair_counts)
    rows = [(node, -bot_id) for bot_id in (1, 2, 3) for node in range(0, 900, bot_id)]
    rows += [(node, node // 3) for node in range(0, 900, 2)]
    nearest = neighbours.nearest_by_groups(literal_table(spark, rows, MEMBERS_DDL), 10)
    assert_same_rows(nearest, brute_force_neighbours(rows, 10))
    assert sum(pairs_per_call) < 900
