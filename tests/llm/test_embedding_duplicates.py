"""Test the pruned graph, and near-duplicate detection against all-pairs cosine similarity."""

from dataclasses import replace

import numpy as np
import pytest

from shelfrank.llm import embedding_duplicates as duplicates
from shelfrank.llm import pruned_graph
from shelfrank.llm.embedding_duplicates import GraphSettings, find_embedding_duplicates
from shelfrank.sources.literal import literal_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, collect_rows

DDL = "vec_id bigint, embedding array<double>"
SMALL_SHARDS = GraphSettings(cluster_size=150, shard_size=120)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors() -> np.ndarray:
    """Generate singletons, near-threshold pairs, exact duplicates, a chain, and tight and loose clusters."""
    rng = np.random.default_rng(0)

    def perturb(centres: np.ndarray, noise: float) -> np.ndarray:
        return l2_normalize(
            centres + noise * l2_normalize(rng.normal(size=centres.shape))
        )

    base = l2_normalize(rng.normal(size=(500, 32)))
    chain = [base[:1]]
    for _ in range(15):
        chain.append(perturb(chain[-1], 0.28))
    clusters = [
        perturb(base[[n] * size], noise)
        for n, size, noise in ((1, 300, 0.05), (2, 60, 0.23))
    ]
    border_points = perturb(base[[1] * 10], 0.32)
    pairs = perturb(base[100:220], 0.32)
    return rng.permutation(
        np.vstack([base, *chain, *clusters, border_points, pairs, base[[2, 2, 100]]])
    )


def brute_force_duplicates(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    labels = np.arange(len(vectors))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return adjacency.sum(axis=1) - 1, labels


def run_embedding_duplicates(
    spark, vectors: np.ndarray, settings: GraphSettings
) -> np.ndarray:
    df = literal_table(spark, enumerate((3 * vectors).tolist()), DDL)
    return np.array(
        sorted(
            collect_rows(find_embedding_duplicates(df, settings).drop("probe_recall"))
        )
    ).T


def test_robust_prune_drops_candidate_occluded_by_selected_neighbour():
    angles = np.array([0, 0.2, 0.3, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = pruned_graph.robust_prune(
        points, np.array([0]), np.array([[2, 0, 3, -1, 1]]), 3, 1.2
    )
    assert sorted(edges[0]) == [-1, 1, 3]


def test_greedy_search_visits_few_nodes_and_finds_nearest_neighbour():
    rng = np.random.default_rng(1)
    medoids = np.arange(4)
    points = l2_normalize(rng.normal(size=(1000, 32)))
    graph = pruned_graph.build_graph(points, medoids, degree=16, beam=16, alpha=1.2)
    queries = l2_normalize(points + 0.05 * rng.normal(size=points.shape))
    visited = pruned_graph.greedy_search(points, graph, medoids, queries, beam=16)
    assert (visited == np.arange(1000)[:, None]).any(axis=1).mean() > 0.95
    assert (visited >= 0).sum(axis=1).mean() < 40


@pytest.mark.parametrize("fan_out", [1024, 6])
def test_links_have_no_false_positives_and_high_recall(spark, fan_out):
    vectors = make_test_vectors()
    true_link_counts, true_components = brute_force_duplicates(vectors)
    settings = replace(SMALL_SHARDS, fan_out=fan_out)
    ids, link_counts, components, is_kept, recall = run_embedding_duplicates(
        spark, vectors, settings
    )
    assert (link_counts <= true_link_counts).all() and link_counts.sum() % 2 == 0
    assert (true_components[components.astype(int)] == true_components).all()
    assert (is_kept == (ids == components)).all()
    assert recall[0] == pytest.approx(
        np.mean(
            link_counts[true_link_counts > 0] / true_link_counts[true_link_counts > 0]
        )
    )
    assert recall[0] > 0.98 and np.mean(components == true_components) > 0.98


def test_failed_recall_audit_widens_search(spark):
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(300, 4)))
    narrow_settings = GraphSettings(cluster_size=20, overlap=1, min_recall=0.93)
    _, link_counts, _, _, recall = run_embedding_duplicates(
        spark, vectors, narrow_settings
    )
    assert (
        recall[0] >= 0.93
        and link_counts.sum() > 0.9 * brute_force_duplicates(vectors)[0].sum()
    )


def test_audit_detects_missed_pair_despite_large_cluster(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_search = duplicates._search
    cluster_size = 150
    vectors = l2_normalize(rng.normal(size=(100 + cluster_size, 32)))
    # The patched search drops the last two vectors on its first attempt.
    *other_ids, a, b = range(len(vectors))
    vectors[other_ids[:cluster_size]] = vectors[other_ids[0]] + 0.002 * rng.normal(
        size=(cluster_size, 32)
    )
    vectors[b] = vectors[a] + 0.2 * vectors[b]

    def lossy_search(df, settings):
        results_df = original_search(df, settings)
        is_widened = settings.beam > GraphSettings.beam
        return (
            results_df if is_widened else results_df.filter(f"vec_id NOT IN ({a}, {b})")
        )

    monkeypatch.setattr(duplicates, "_search", lossy_search)
    _, link_counts, *_ = run_embedding_duplicates(spark, vectors, GraphSettings())
    assert (
        link_counts[a] == 1
        and (link_counts == brute_force_duplicates(vectors)[0]).all()
    )


def test_probes_detect_low_recall_in_one_scan_when_no_duplicates_exist(
    spark, monkeypatch
):
    sample_sizes = []
    original_recalls = duplicates._recalls

    def spy_recalls(sample, *args):
        sample_sizes.append(len(sample))
        return original_recalls(sample, *args)

    monkeypatch.setattr(duplicates, "_recalls", spy_recalls)
    vectors = l2_normalize(np.random.default_rng(4).normal(size=(800, 32)))
    narrow_settings = GraphSettings(cluster_size=60, overlap=1, audit_size=100)
    result = find_embedding_duplicates(
        literal_table(spark, enumerate(vectors.tolist()), DDL), narrow_settings
    )
    assert_same_rows(
        result.drop("probe_recall"), [(n, 0, n, True, None) for n in range(800)]
    )
    assert result.first().probe_recall >= 0.95 and sample_sizes == [200, 200]


def test_recall_is_null_when_no_duplicates_exist(spark):
    df = literal_table(spark, enumerate(np.eye(3).tolist()), DDL)
    assert (
        collect_rows(find_embedding_duplicates(df).select("n_links", "recall"))
        == [(0, None)] * 3
    )


def test_invalid_vectors_have_no_links(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -infinity],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
    ]
    rows += [
        (21, None),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
        (24, [2.0]),
    ]
    rows += [(30, [0.0, 1.0]), (30, [0.0, -1.0]), (31, [0.1, 1.0]), (None, [0.1, -1.0])]
    df = with_clashing_columns(literal_table(spark, rows, DDL))
    expected = [(n, 0, n, True) for n in [*range(12), 22, 23, 24]]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [
        (21, 0, 21, True),
        (30, 1, 30, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    expected += [(None, 1, 30, False)]
    assert_same_rows(
        find_embedding_duplicates(df).drop("recall", "probe_recall"), expected
    )
    assert find_embedding_duplicates(df.filter("false")).isEmpty()
