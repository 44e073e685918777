"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.language_model import (
    LanguageModelSettings,
    fit_corpus_model,
    score_corpus,
)
from shelfrank.llm.support.tables import assign_block
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

END, START = "end", "start"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceModel:
    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngrams in self.events(text):
                self.counts.update(ngrams)
                self.contexts.update(ngram[:-1] for ngram in ngrams)
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def events(self, text: str | None) -> list[list[tuple]]:
        padded = (*[START] * self.order, *tokenize(text))
        stops = range(self.order + 1, len(padded) + 1)
        return [
            [padded[stop - k : stop] for k in range(1, self.order + 1)]
            for stop in stops
        ]

    def shares(self, weights: np.ndarray, ngrams: list[tuple]) -> list[float]:
        """Return the terms of a token's probability: the uniform term, then one per n-gram order."""
        terms = [1 / (len(self.words) + 1)]
        for order_weights, ngram in zip(weights, ngrams):
            context_count = self.contexts[ngram[:-1]]
            weight = order_weights[context_count.bit_length()] if context_count else 0
            order_term = weight * self.counts[ngram] / max(context_count, 1)
            terms = [*((1 - weight) * term for term in terms), order_term]
        return terms

    def step(self, weights: np.ndarray, texts: list) -> np.ndarray:
        expected_counts = defaultdict(lambda: np.array([0.5, 1.0]))
        for ngrams in (event for text in texts for event in self.events(text)):
            terms = self.shares(weights, ngrams)
            for k, ngram in enumerate(ngrams):
                bucket = k, self.contexts[ngram[:-1]].bit_length()
                expected_counts[bucket] += np.array(
                    [terms[k + 1], sum(terms[: k + 2])]
                ) / sum(terms)
        new_weights = np.full(weights.shape, 0.5)
        for bucket, (order_mass, cumulative_mass) in expected_counts.items():
            new_weights[bucket] = order_mass / cumulative_mass
        return new_weights

    def base(self, text: str | None) -> tuple:
        counts = [self.counts[token,] for token in tokenize(text)]
        total = self.contexts[()] + 0.1 * (len(self.words) + 1)
        score = sum(math.log10((count + 0.1) / total) for count in counts)
        return len(counts), sum(count > 0 for count in counts), score

    def score(self, weights: np.ndarray, text: str | None) -> float:
        return sum(
            math.log10(sum(self.shares(weights, event))) for event in self.events(text)
        )


def make_markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain with occasional rare words."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randint(5, 50)):
        likely_id = (3 * word_ids[-2] + word_ids[-1] + 1) % 13
        word_ids += rng.choices(
            [likely_id, rng.randrange(13), rng.randrange(900)], [6, 3, 1]
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def chained(spark):
    rows = [(n, make_markov_text(n)) for n in range(400)]
    settings = LanguageModelSettings(
        deleted_one_in=4, tolerance=1e-6, shard_bytes=1 << 20
    )
    return rows, fit_corpus_model(
        make_documents(spark, rows), F.expr("doc_id >= 50"), settings
    )


def test_weights_converge_to_em_fixed_point_on_held_out_texts(spark, chained):
    rows, model = chained
    block_by_id = dict(
        collect_rows(spark.range(400).select("id", assign_block("id", F.lit(4))))
    )
    reference = ReferenceModel([text for n, text in rows[50:] if block_by_id[n]], 3)
    held_out = [text for n, text in rows[50:] if not block_by_id[n]]
    weights = model.mixture.weights
    assert np.abs(reference.step(weights, held_out) - weights)[:, 1:].max() < 0.01
    assert np.abs(weights - 0.5)[:, 1:].max() > 0.3
    mean_log_prob = sum(reference.score(weights, t) for t in held_out) / sum(
        len(tokenize(t)) for t in held_out
    )
    assert model.history[-1] == pytest.approx(mean_log_prob, abs=1e-4)


def test_probabilities_sum_to_one_for_any_context(chained):
    rows, model = chained
    reference = ReferenceModel([text for _, text in rows[50:]], 3)
    assert model.mixture.vocabulary == len(reference.words)
    for u, v in [(START, START), (b"w0", b"w1"), (b"new", b"w1"), (b"w1", b"new")]:
        events = ([(w,), (v, w), (u, v, w)] for w in [*reference.words, b"unknown"])
        assert sum(
            sum(reference.shares(model.mixture.weights, e)) for e in events
        ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_unseen_texts(chained):
    unseen_df = score_corpus(chained[1]).filter("NOT trained")
    score, base_score = unseen_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0 > score > 0.8 * base_score


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_rows_match_reference_with_small_relayed_shards(spark, order):
    rows = [(n, make_markov_text(n)) for n in range(60)] + edge_case_rows("w0 w1")
    rows += [(61, "W0\tw1\vÉ é\r\n"), *[(62, "w1 w1 w1")] * 20]
    settings = LanguageModelSettings(order, max_steps=1, shard_bytes=4000, fan_out=4)
    docs = with_clashing_columns(make_documents(spark, rows))
    model = fit_corpus_model(docs, F.expr("doc_id % 5 != 0"), settings)
    train_mask = [n is not None and n % 5 != 0 for n, _ in rows]
    reference = ReferenceModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], order
    )
    expected = [
        (
            n,
            is_train,
            *reference.base(text),
            reference.score(model.mixture.weights, text),
        )
        for (n, text), is_train in zip(rows, train_mask)
    ]
    assert_same_rows(score_corpus(model).drop("perplexity"), expected)


def test_leave_one_out_scores_match_reference(spark):
    rows = [(n, make_markov_text(n)) for n in range(30)]
    rows += [
        (31, None),
        (32, ""),
        (None, "w0 w1"),
        (33, "x y x y x y"),
        *[(34, "w1 w1 w1")] * 2,
    ]
    settings = LanguageModelSettings(max_steps=1, shard_bytes=2000, leave_own_out=True)
    model = fit_corpus_model(
        make_documents(spark, rows), F.expr("doc_id % 5 != 0"), settings
    )
    train_texts = {
        index: text for index, (n, text) in enumerate(rows) if n is not None and n % 5
    }
    vocabulary = ReferenceModel(list(train_texts.values()), 1).words
    expected = []
    for index, (n, text) in enumerate(rows):
        reference = ReferenceModel(
            [
                other_text
                for other_index, other_text in train_texts.items()
                if other_index != index
            ],
            3,
        )
        reference.words = vocabulary
        score = reference.score(model.mixture.weights, text)
        expected.append((n, index in train_texts, *reference.base(text), score))
    assert_same_rows(score_corpus(model).drop("perplexity"), expected)


def test_training_gibberish_has_high_perplexity_only_with_leave_one_out(spark):
    # The last text is synthetic gibberish.
    rows = [
        *((n, make_markov_text(n)) for n in range(200)),
        (200, " ".join(map(hex, range(60)))),
    ]

    def get_gibberish_rank(leave_own_out: bool) -> int:
        settings = LanguageModelSettings(max_steps=1, leave_own_out=leave_own_out)
        scores_df = score_corpus(
            fit_corpus_model(make_documents(spark, rows), F.lit(True), settings)
        )
        return [
            n for _, n in sorted(collect_rows(scores_df.select("perplexity", "doc_id")))
        ].index(200)

    assert get_gibberish_rank(False) < len(rows) // 2
    assert get_gibberish_rank(True) == len(rows) - 1


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_handles_empty_training_set(spark, rows):
    model = fit_corpus_model(
        make_documents(spark, rows), F.lit(False), LanguageModelSettings(order=2)
    )
    assert collect_rows(score_corpus(model)) == [(1, False, 3, 0, 0.0, 0.0, 1.0)] * len(
        rows
    )


def test_sample_corpus_scores_match_reference(spark, small_dir):
    rows = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    is_held_out = {n: zlib.crc32(str(n).encode()) % 10 == 0 for n, _ in rows}
    reference = ReferenceModel([text for n, text in rows if not is_held_out[n]], 1)
    scores_df = queries.language_model_scores(spark, small_dir)
    assert_same_rows(
        scores_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (n, is_held_out[n], reference.contexts[()], *reference.base(text))
            for n, text in rows
        ],
    )
    assert (
        scores_df.filter("held_out").agg(F.expr("sum(score - base_score)")).first()[0]
        > 0
    )
