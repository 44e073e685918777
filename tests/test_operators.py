"""Tests for generic DataFrame operators against brute-force references, using skewed input."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators.concurrent import run_concurrently
from shelfrank.operators.expand import repeat_rows
from shelfrank.operators.graphs import connected_components, pagerank
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ordered import with_earlier_total, with_previous
from shelfrank.operators.scaling import (
    apply_scaling,
    fill_with_mean,
    fit_scaling,
    minmax_scale,
)
from shelfrank.operators.similarity import long_set_candidates, top_matches
from shelfrank.sources.literal import literal_table
from tests.support import assert_same_rows, physical_plan, collect_rows


def test_lookup_join_is_null_safe(spark):
    fact_df = literal_table(
        spark, [(None, "a"), (0, "b"), (1, "c")], "key int, fact string"
    )
    dimension_df = literal_table(
        spark, [(None, "null"), (0, "zero")], "key int, name string"
    )
    expected = [(None, "a", "null"), (0, "b", "zero"), (1, "c", None)]
    assert_same_rows(lookup_join(fact_df, dimension_df, ["key"]), expected)


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.expr("nullif(if(id % 3 = 0, 0, id % 997), 1)")
    fact_df = spark.range(0, 60_000, 1, 8).withColumn("key", skewed_key)
    key_counts_df = fact_df.groupBy("key").count()

    def get_executed_plan(joined_df) -> str:
        result_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        result_df.collect()
        return physical_plan(result_df)

    assert "skew=true" in get_executed_plan(
        lookup_join(fact_df, key_counts_df, ["key"])
    )
    assert "skew=true" not in get_executed_plan(
        fact_df.join(key_counts_df, "key", "left")
    )


@pytest.fixture
def timeline():
    """Return ordered (key, time, value) rows per key. Two hot keys, one null, span partitions."""
    rng = random.Random(1)
    sizes = {
        None: 300,
        0: 1,
        5: 400,
        **{key: rng.randint(1, 6) for key in range(6, 60)},
    }
    return [
        [(key, time, rng.randrange(100)) for time in range(n)]
        for key, n in sizes.items()
    ]


def shuffled_table(spark, timeline):
    rows = [row for group in timeline for row in group]
    random.Random(2).shuffle(rows)
    return literal_table(spark, rows, "key int, time int, value int")


@pytest.mark.parametrize("least_value", [0, 99])
def test_previous_row_is_found_across_partitions(
    spark, like_a_cluster, timeline, least_value
):
    expected = []
    for group in timeline:
        previous = (None, None)
        for key, time, value in group:
            expected.append((key, time, *previous))
            previous = (time, value) if value >= least_value else previous

    predicate = F.col("value") >= least_value
    result_df = with_previous(
        shuffled_table(spark, timeline), ["key"], ["time"], ["value"], predicate
    )
    result_df = result_df.selectExpr(
        "key", "time", "previous.time AS previous_time", "previous.value"
    )
    assert_same_rows(result_df, expected)


def test_exclusive_running_total_spans_partitions(spark, like_a_cluster, timeline):
    expected = [
        (*row, total)
        for group in timeline
        for row, total in zip(group, accumulate((row[2] for row in group), initial=0))
    ]
    input_df = shuffled_table(spark, timeline)
    result_df = with_earlier_total(input_df, ["key"], ["time"], "value", "total")
    assert_same_rows(result_df, expected)
    partitions_df = (
        result_df.withColumn("task", F.spark_partition_id())
        .filter("key = 5")
        .select("task")
    )
    assert len(set(collect_rows(partitions_df))) > 1


def test_repeat_rows_indexes_copies_and_splits_large_counts_across_partitions(spark):
    counts = {"none": 0, "one": 1, "full": 10, "over": 11, "heavy": 95}
    input_df = literal_table(spark, counts.items(), "name string, copies int")
    repeated_df = repeat_rows(input_df, "copies", chunk_size=10)
    assert_same_rows(
        repeated_df, [(name, n) for name, count in counts.items() for n in range(count)]
    )
    partitions_df = repeated_df.withColumn("task", F.spark_partition_id()).filter(
        "name = 'heavy'"
    )
    assert len(set(collect_rows(partitions_df.select("task")))) > 1


@pytest.fixture
def numbers(spark):
    rows = [
        (2, 7.0, None, 1),
        (4, 7.0, None, 3),
        (None, None, None, 9),
        (10, 7.0, None, 0),
    ]
    return literal_table(
        spark, rows, "varied int, constant double, unknown double, weight int"
    )


def test_minmax_scale_keeps_nulls_and_zeroes_constants(numbers):
    scaled_df = minmax_scale(numbers.drop("weight"), ["varied", "constant", "unknown"])
    assert_same_rows(
        scaled_df, [(0.0, 0.0, None), (0.25, 0.0, None), (None,) * 3, (1.0, 0.0, None)]
    )


def test_fill_with_mean_excludes_nulls_from_weighted_mean(numbers):
    factors = {"varied": 2, "constant": 0.5, "unknown": 1}
    filled_df = fill_with_mean(numbers, factors, weights={"varied": "weight"})
    assert_same_rows(filled_df.filter("weight = 9"), [(7.0, 3.5, None, 9)])


def test_scaling_bounds_include_imputed_values_and_do_not_clip(spark, numbers):
    parameters = fit_scaling(numbers, ["constant", "unknown"], fill_factor=0.5)
    unseen_df = literal_table(
        spark, [(14.0, 3.0), (None, None)], "constant double, unknown double"
    )
    assert_same_rows(apply_scaling(unseen_df, parameters), [(3.0, 0.0), (0.0, 0.0)])


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    groups = [range(400), range(1000, 1200), range(2000, 2001)]
    chain = [(n, n + 1) for n in groups[0][:-1]]
    star = [(n, 1100) for n in groups[1]]
    edges = [*chain, *star, (2000, 2000), (2000, 2000)]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        literal_table(spark, edges, "source bigint, target bigint")
    )
    for node, component in sorted(collect_rows(components_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 2)]
    transition = np.zeros((5, 5))
    for source, target, weight in edges:
        transition[source, target] = weight
    transition[[3, 4]] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    scores = np.full(5, 0.2)
    for _ in range(3):
        scores = 0.15 / 5 + 0.85 * scores @ transition

    edges_df = literal_table(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    result_df = pagerank(spark.range(5).toDF("node"), edges_df, iterations=3)
    assert_same_rows(result_df, enumerate(scores.tolist()))


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.5, 1.0])
def test_top_matches_equals_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    vocabulary = ["", *"abcdefghijklmnop"]

    def make_token_sets(count: int) -> list[tuple[int, list[str]]]:
        sizes = rng.choices([1, 2, 2, 3, 4, 5, 6, 10, 11, 13], k=count)
        sets = [sorted(rng.sample(vocabulary, size)) for size in sizes]
        return list(enumerate(sets + [["a", "b"], list("abcdefghijkl")] * 6))

    probes = make_token_sets(60)
    targets = make_token_sets(300)
    expected = []
    for probe, left in probes:
        scored = [
            (len({*left} & {*right}) / len({*left, *right}), n) for n, right in targets
        ]
        top_k = sorted(
            (-jaccard, target) for jaccard, target in scored if jaccard >= threshold
        )[:4]
        expected += [
            (probe, target, -score, rank)
            for rank, (score, target) in enumerate(top_k, 1)
        ]

    matches_df = top_matches(
        literal_table(spark, probes, "probe int, tokens array<string>"),
        literal_table(spark, targets, "target int, tokens array<string>"),
        threshold,
        k=4,
    )
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize(
    "sizes, vocabulary", [(range(11, 16), 200), (range(6, 150), 2000)]
)
def test_long_set_candidates_prunes_pairs_without_false_negatives(
    spark, sizes, vocabulary
):
    rng = random.Random(4)
    tokens = list(map(str, range(vocabulary)))
    token_sets = [set(rng.sample(tokens, rng.choice(sizes))) for _ in range(800)]
    probes = token_sets[:400]
    targets = token_sets[400:]
    # Give every fourth target a Jaccard similarity to its probe at or just below the threshold.
    for n in range(0, 400, 4):
        overlap = rng.randint((len(probes[n]) + 1) // 2, len(probes[n]))
        shared_tokens = rng.sample(sorted(probes[n]), overlap)
        extra_count = 2 * len(shared_tokens) - len(probes[n]) + (n % 20 == 0)
        targets[n] = {
            *shared_tokens,
            *rng.sample(sorted(set(tokens) - probes[n]), extra_count),
        }

    input_dfs = (
        literal_table(
            spark, enumerate(map(sorted, sets)), f"{name} int, tokens array<string>"
        )
        for name, sets in (("probe", probes), ("target", targets))
    )
    candidates = set(collect_rows(long_set_candidates(*input_dfs, 0.5)))
    matches = {
        (p, t)
        for p, left in enumerate(probes)
        for t, right in enumerate(targets)
        if 3 * len(left & right) >= len(left) + len(right)
        and max(len(left), len(right)) > 10
    }
    assert len(matches) > 70 and matches <= candidates
    assert len(candidates) < 0.01 * len(probes) * len(targets)


def test_run_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    assert run_concurrently(spark, lambda: 1, lambda: sc.getLocalProperty("owner")) == [
        1,
        "test",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
