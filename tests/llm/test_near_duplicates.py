"""Test ProbMinHash against exact probability Jaccard, and clustering against brute force."""

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from shelfrank.llm import near_duplicates, probminhash
from shelfrank.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelfrank.llm.support.arrays import GOLDEN_RATIO_64, mix64
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    make_text,
    with_clashing_columns,
    words,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def shingles(text: str, width: int = 5) -> Counter:
    tokens = words_of(text)
    counts = Counter(
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))
    )
    return Counter({shingle: 1 + log(count) for shingle, count in counts.items()})


def similarity(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def brute_force_classes(texts: list[str]) -> list[tuple]:
    bags, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and similarity(bags[a], bags[b]) >= 0.8 - 1e-12:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(doc_id, label, doc_id == label) for doc_id, label in enumerate(labels)]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


@pytest.fixture(scope="module")
def weighted_texts() -> list[str]:
    rng = random.Random(0)
    weights_by_length = {
        length: rng.sample(range(1, 40), 8) for length in range(1, 60, 5)
    }
    return [
        " ".join(rng.choices("abcdefgh", weights, k=length))
        for length, weights in weights_by_length.items()
    ]


def test_similarity_and_upper_bound_agree_with_reference(weighted_texts):
    bags = probminhash.build_shingle_bags(weighted_texts, 1)
    bounds = probminhash.similarity_upper_bounds(bags)
    for a, b in combinations(range(len(bags)), 2):
        exact = similarity(
            shingles(weighted_texts[a], 1), shingles(weighted_texts[b], 1)
        )
        assert probminhash.probability_jaccard(bags[a], bags[b]) == pytest.approx(exact)
        assert bounds[a, b] >= exact - 1e-5


def test_signature_match_rate_approximates_similarity(weighted_texts):
    bags = probminhash.build_shingle_bags(weighted_texts, 1)
    signatures = probminhash.compute_signatures(bags, 4096)
    for a, b in combinations(range(len(bags)), 2):
        exact = probminhash.probability_jaccard(bags[a], bags[b])
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            exact, abs=0.035
        )


def test_early_stopping_does_not_change_signatures(weighted_texts):
    bags = probminhash.build_shingle_bags([*weighted_texts, make_text(1, 500)], 2)
    steps = np.arange(1, 401, dtype=np.uint64)[:, None] * np.uint64(GOLDEN_RATIO_64)
    for bag, signature in zip(bags, probminhash.compute_signatures(bags, 16)):
        bits = mix64(bag.shingles + steps)
        times = np.cumsum(-np.log((bits % 2**40 + 0.5) / 2**40), axis=0) / bag.weights
        min_indices = [
            np.where(bits >> 60 == n, times, np.inf).min(axis=0).argmin()
            for n in range(16)
        ]
        assert (bag.shingles[min_indices] == signature).all()


@pytest.mark.parametrize("sizes", [{}, {"slice_size": 20_000, "block_size": 80_000}])
def test_clusters_match_brute_force(spark, sizes):
    rng, passage = random.Random(1), make_text(2, 60)
    texts = [
        apply_random_edits(rng, make_text(0, 100), rng.choice([0, 1, 1, 2, 3, 5]))
        for _ in range(70)
    ]
    texts += [f"{passage} {make_text(10 + n, rng.randint(3, 25))}" for n in range(50)]
    texts += [f"{make_text(3, 8)} " * n + make_text(4, 8) for n in (1, 2, 6, 7, 30)]
    texts += [
        make_text(5, 100),
        make_text(5, 100).upper().replace(" ", ", "),
        make_text(6, 100),
    ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    docs = make_documents(spark, enumerate(texts))
    clusters = cluster_near_duplicates(docs, NearDuplicateSettings(**sizes))
    assert_same_rows(clusters, brute_force_classes(texts))


def test_large_cluster_is_verified_in_small_cells(spark, monkeypatch):
    cell_sizes = []
    original_verified_links = near_duplicates._verified_links

    def spy_verified_links(cells, *args):
        cell_sizes.extend(
            size for _, size in collect_rows(cells.groupBy("cell").count())
        )
        return original_verified_links(cells, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", spy_verified_links)
    rng = random.Random(2)
    docs = make_documents(
        spark, [(n, apply_random_edits(rng, make_text(0, 150), 1)) for n in range(1200)]
    )
    clusters = cluster_near_duplicates(docs, NearDuplicateSettings(slice_size=300_000))
    assert_same_rows(clusters, [(n, 0, n == 0) for n in range(1200)])
    assert max(cell_sizes) < 150 and sum(cell_sizes) < 15 * 1200


def test_shuffle_volume_scales_linearly_for_templated_documents(spark, monkeypatch):
    shuffle_counts = []
    original_cell_texts = near_duplicates._cell_texts

    def spy_cell_texts(cells, docs):
        shuffle_counts[-1] += cells.count()
        return original_cell_texts(cells, docs)

    monkeypatch.setattr(near_duplicates, "_cell_texts", spy_cell_texts)
    for num_docs in (1000, 2000):
        shuffle_counts.append(0)
        docs = make_documents(
            spark,
            [
                (n, f"{make_text(0, 160)} {make_text(n + 1, 30)}")
                for n in range(num_docs)
            ],
        )
        assert cluster_near_duplicates(docs).filter("kept").count() == num_docs
    assert (
        shuffle_counts[0] <= 3.1 * 1000 and shuffle_counts[1] <= 2.1 * shuffle_counts[0]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    extra_rows = [(7, "Two words"), (8, "two, WORDS"), (9, "two"), (10, "!")]
    extra_rows.append((-5, edge_case_rows("changed")[-1][1]))
    rows = [*edge_case_rows(), *extra_rows, (None, make_text(5)), (11, "b"), (11, "a")]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(n, "mine") for n in (-2, -3, -4, -6, None, None, 7, 9, 10, 11)]
    assert_same_rows(
        deduplicated.filter("text != 'b'").select("doc_id", "kept"), expected
    )
    assert drop_near_duplicates(docs.filter("false")).isEmpty()
