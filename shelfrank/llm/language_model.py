"""Score a corpus with an n-gram model trained on it and smoothed by deleted interpolation.

The model is as large as the corpus, so it is never collected, pruned or broadcast:

1. Documents are tokenized once and stored in shards.
2. For each order in turn, every shard emits its distinct n-grams and receives their global
   training counts. Only one order's partial counts are on disk at a time.
3. A fraction of the training documents is held out ("deleted") from the counts and used to fit the
   interpolation weights by expectation-maximisation (EM). Each iteration is a single scan that
   returns a few hundred sums.
4. Each shard scores its own documents using the fitted weights and the full training counts.
"""

from dataclasses import dataclass, replace
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.interpolation import Estimates, Mixture
from shelfrank.llm.support.arrays import GOLDEN_RATIO_64, mix64, offsets
from shelfrank.llm.support.batches import (
    to_bytes_list,
    map_cogroups,
    map_packed_rows,
    map_shards,
)
from shelfrank.llm.support.parcels import (
    FAN_OUT,
    SHUFFLE_BLOCK_DDL,
    pack_numbers,
    unpack_numbers,
)
from shelfrank.llm.support.tables import assign_block, estimate_partition_count
from shelfrank.llm.support.totals import KeyTotals
from shelfrank.llm.support.word_ids import (
    BREAK_TOKEN,
    build_lowercase_table,
    factorize_hashes,
    encode_words,
    hash_words,
)
from shelfrank.operators.joins import union_all
from shelfrank.storage.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    release,
)

# Document roles: not in the training set, retained in the counts, or held out to fit the weights.
_UNSEEN, _RETAINED, _DELETED = range(3)

_TRANSLATION_TABLE = build_lowercase_table(spaces=b"\t\n\v\f\r")
_DOCUMENTS_DDL = "doc_ids array<bigint>, documents binary"
_SHARDS_DDL = f"route bigint, {_DOCUMENTS_DDL}, vocabulary binary, tokens binary"
_CORPUS_SIZE_FIELDS = (
    "train_tokens",
    "train_words",
    "retained_tokens",
    "retained_words",
)
_COUNTED_SHARDS_DDL = f"{_DOCUMENTS_DDL}, counts binary, ranks binary, deleted binary"
_COUNTED_SHARDS_DDL += "".join(f", {size} double" for size in _CORPUS_SIZE_FIELDS)
_SCORES_DDL = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, "
    "base_score double, score double"
)

# Shard-local EM iterations run during the first scan, which save most of the global iterations.
_WARM_UP_STEPS = 25


@dataclass(frozen=True)
class LanguageModelSettings:
    """Settings for fitting the n-gram model.

    One in `deleted_one_in` training documents is held out to fit the weights, selected by ID hash.
    EM stops when the log10 probability per token improves by less than `tolerance`, or after
    `max_steps`. `shard_bytes` and `fan_out` control partitioning and don't affect the counts.

    Training documents contribute to their own counts, so even gibberish gets a normal score. With
    `leave_own_out`, each row is scored using the counts from all other rows (leave-one-out), with
    the same weights and vocabulary, so a corpus can be filtered by its own model. This adds one
    sort per order and no shuffle.
    """

    order: int = 3
    deleted_one_in: int = 10
    tolerance: float = 1e-4
    max_steps: int = 30
    shard_bytes: int = 4 << 20
    fan_out: int = FAN_OUT
    leave_own_out: bool = False


@dataclass(frozen=True)
class CorpusModel:
    """A fitted `mixture` and the corpus shards, annotated with per-token n-gram counts.

    `history` holds the mean log10 probability of the held-out tokens before each EM iteration.
    """

    mixture: Mixture
    train_tokens: int
    history: list[float]
    shards: DataFrame
    leave_own_out: bool


def fit_corpus_model(
    docs: DataFrame,
    is_train: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> CorpusModel:
    """Fit an n-gram model on the rows matching `is_train`, and prepare all rows for scoring.

    `docs` needs an integer `doc_id` and a `text` column; other columns are ignored. Text is
    lowercased (A-Z only), split on ASCII whitespace and terminated with an end token. Contexts
    never cross document boundaries. N-grams are identified by 64-bit hashes.

    Null text is treated as empty and contains only the end token. Long texts are never truncated.
    Each row is counted and scored separately, including duplicates and rows with a null ID. A null
    `is_train` is treated as false. If no document is held out, all weights are 0.5.
    """
    is_held_out = assign_block("doc_id", F.lit(settings.deleted_one_in)) == 0
    role = (
        F.when(is_train & is_held_out, _DELETED)
        .when(is_train, _RETAINED)
        .otherwise(_UNSEEN)
    )
    docs = docs.select(F.col("doc_id").cast("long"), role, F.col("text").cast("string"))
    docs = docs.toDF("doc_id", "role", "text")
    shards = materialize(
        map_shards(docs, "text", _tokenize, _SHARDS_DDL, settings.shard_bytes)
    )
    num_partitions = estimate_partition_count(shards, F.lit(1), 1)
    totals = KeyTotals(num_partitions, num_partitions, settings.fan_out)

    counts_by_order = []
    for order in range(1, settings.order + 1):
        emit_counts = partial(_emit_ngram_counts, totals, order)
        global_counts = totals.answers(
            map_packed_rows(shards.drop("doc_ids"), emit_counts, SHUFFLE_BLOCK_DDL)
        )
        counts_by_order.append(
            materialize_with_shuffle_cleanup(
                global_counts.withColumn("order", F.lit(order))
            )
        )
    attach_counts = partial(_attach_counts, settings.leave_own_out)
    counted_shards = map_cogroups(
        shards,
        union_all(counts_by_order),
        ["route"],
        attach_counts,
        _COUNTED_SHARDS_DDL,
    )
    counted_shards = materialize_with_shuffle_cleanup(counted_shards)
    release(shards, *counts_by_order)

    sizes = (
        round(size or 0)
        for size in counted_shards.agg(*map(F.sum, _CORPUS_SIZE_FIELDS)).first()
    )
    train_tokens, vocab_size, retained_tokens, retained_vocab_size = sizes
    initial_mixture = Mixture.even(settings.order, retained_vocab_size)
    held_out = counted_shards.select("documents", "deleted")
    mixture, history = _fit_mixture(
        held_out, initial_mixture, retained_tokens, settings
    )
    mixture = replace(mixture, vocabulary=vocab_size)
    return CorpusModel(
        mixture, train_tokens, history, counted_shards, settings.leave_own_out
    )


def score_corpus(model: CorpusModel, base_smoothing: float = 0.1) -> DataFrame:
    """Return one row per corpus document with its `doc_id`, a `trained` flag and its scores.

    `n_tokens` is the document length, and `n_known` counts its tokens that were seen in training.
    `score` is the document's log10 probability, from which `perplexity` is derived. `base_score` is
    the log10 probability under a unigram model with additive smoothing of `base_smoothing`.

    Unless the model uses `leave_own_out`, a training document contributes to the counts behind
    these metrics, so compare it only with other training documents. With no training data, every
    token maps to the unknown token and both scores are 0. Empty input yields an empty result.
    """
    score_shard = partial(
        _score_documents,
        model.mixture,
        model.train_tokens,
        base_smoothing,
        model.leave_own_out,
    )
    shards = model.shards.select("doc_ids", "documents", "counts", "ranks")
    scores = map_packed_rows(shards, score_shard, _SCORES_DDL)
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _tokenize(number: int, rows: pa.Table) -> list:
    texts = (
        text.translate(_TRANSLATION_TABLE) + BREAK_TOKEN
        for text in to_bytes_list(rows["text"])
    )
    ids, vocabulary = encode_words(b"".join(texts))
    documents = [rows["role"].to_numpy(), np.diff(np.flatnonzero(ids == 0))]
    packed_vocab = zstandard.compress(
        b" ".join(vocabulary.to_numpy(zero_copy_only=False))
    )
    doc_ids = rows["doc_id"].to_pylist()
    return [
        [number],
        [doc_ids],
        pack_numbers(documents),
        [packed_vocab],
        pack_numbers([ids[1:]]),
    ]


def _words(vocabulary: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a stored shard into a hash per word ID and a word ID per token."""
    return (
        hash_words(zstandard.decompress(vocabulary).split(b" ")),
        unpack_numbers(tokens)[0],
    )


def _index_ngrams(
    order: int, lengths: np.ndarray, hashes: np.ndarray, ids: np.ndarray
) -> tuple:
    """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
    if order == 1:
        distinct, ngram_ids = factorize_hashes(hashes)
        return distinct, ngram_ids[ids]
    keys = token_hashes = hashes[ids]
    for _ in range(1, order):
        keys = (
            mix64(_lag_within_documents(keys, lengths, GOLDEN_RATIO_64)) + token_hashes
        )
    return factorize_hashes(keys)


def _lag_within_documents(
    values: np.ndarray, lengths: np.ndarray, fill_value: int | np.ndarray
) -> np.ndarray:
    shifted = np.roll(values, 1, axis=-1)
    shifted[..., offsets(lengths)[:-1]] = fill_value
    return shifted


def _emit_ngram_counts(
    totals: KeyTotals, order: int, shard: int, documents: bytes, *words: bytes
) -> list:
    roles, lengths = unpack_numbers(documents)
    keys, ngram_ids = _index_ngrams(order, lengths, *_words(*words))
    counts = np.bincount(
        ngram_ids * 3 + np.repeat(roles, lengths), minlength=3 * len(keys)
    )
    return totals.report(shard, keys, counts[_RETAINED::3], counts[_DELETED::3])


def _attach_counts(leave_own_out: bool, shard: pa.Table, answers: pa.Table) -> list:
    """Attach training n-gram counts to all tokens, and retained-set counts to held-out tokens."""
    row = shard.to_pylist()[0]
    roles, lengths = unpack_numbers(row["documents"])
    roles, counts, retained_counts, in_doc_counts = (
        np.repeat(roles, lengths),
        [],
        [],
        [],
    )
    words = _words(row["vocabulary"], row["tokens"])
    for totals_row in answers.sort_by("order").to_pylist():
        _, ngram_ids = _index_ngrams(totals_row["order"], lengths, *words)
        retained_totals, held_out_totals = unpack_numbers(totals_row["totals"])
        counts.append((retained_totals + held_out_totals)[ngram_ids])
        retained_counts.append(retained_totals[ngram_ids])
        if leave_own_out:
            in_doc_counts.append(
                _count_within_documents(ngram_ids, lengths) * (roles != _UNSEEN)
            )

    # Each of a word's c occurrences adds 1 / c, so summing across shards gives the vocabulary size.
    samples = (counts[0][roles != _UNSEEN], retained_counts[0][roles == _RETAINED])
    sizes = [
        [float(size)]
        for sample in samples
        for size in (len(sample), (1 / sample).sum())
    ]
    held_out = pack_numbers([count[roles == _DELETED] for count in retained_counts])
    if leave_own_out:
        counts = np.subtract(counts, in_doc_counts)
    # Dictionary-encode the counts: there are few distinct values, so ranks take less space.
    distinct_counts = np.unique_counts(counts).values
    packed = map(
        pack_numbers,
        ([distinct_counts], list(np.searchsorted(distinct_counts, counts))),
    )
    return [shard["doc_ids"], shard["documents"], *packed, held_out, *sizes]


def _count_within_documents(ngram_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token's n-gram within the same document."""
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    doc_ngrams = np.unique_all(doc_indices * len(ngram_ids) + ngram_ids)
    return doc_ngrams.counts[doc_ngrams.inverse_indices]


def _compute_ngram_estimates(
    counts: np.ndarray, lengths: np.ndarray, tokens: int | np.ndarray
) -> Estimates:
    """Compute maximum-likelihood estimates from per-token n-gram counts.

    The context is the (n-1)-gram ending at the previous token. The first token of a document uses
    the end-token count as its context count, since every document has one start and one end.
    """
    doc_counts = counts[0, np.cumsum(lengths) - 1]
    context_counts = [
        np.full(counts.shape[1], tokens),
        *_lag_within_documents(counts[:-1], lengths, doc_counts),
    ]
    return Estimates.of(counts, np.array(context_counts))


def _fit_mixture(
    deleted: DataFrame, mixture: Mixture, tokens: int, settings: LanguageModelSettings
) -> tuple[Mixture, list[float]]:
    def run_em_step(current: Mixture, own_steps: int) -> tuple[Mixture, float]:
        e_step = partial(_run_expectation_step, current, tokens, own_steps)
        partial_sums = map_packed_rows(deleted, e_step, "cell int, value double")
        sums = np.zeros(2 * current.weights.size + 2)
        for cell, value in partial_sums.groupBy("cell").sum("value").collect():
            sums[cell] = value
        expected = sums[2:].reshape(2, *current.weights.shape)
        return current.maximized(expected), sums[0] / max(sums[1], 1)

    (mixture, _), history = run_em_step(mixture, _WARM_UP_STEPS), [-inf]
    for _ in range(settings.max_steps):
        mixture, log_likelihood = run_em_step(mixture, 0)
        history.append(log_likelihood)
        if log_likelihood - history[-2] < settings.tolerance:
            break
    return mixture, history[1:]


def _run_expectation_step(
    mixture: Mixture, tokens: int, own_steps: int, documents: bytes, deleted: bytes
) -> list:
    """Return the held-out log10 probability, token count and expected counts as a sparse vector."""
    roles, lengths = unpack_numbers(documents)
    estimates = _compute_ngram_estimates(
        np.array(unpack_numbers(deleted)), lengths[roles == _DELETED], tokens
    )
    for _ in range(own_steps):
        mixture = mixture.maximized(mixture.expectations(estimates))
    log_probs = np.log10(mixture.probabilities(estimates)[-1])
    sums = np.append([log_probs.sum(), len(log_probs)], mixture.expectations(estimates))
    return [np.flatnonzero(sums), sums[sums != 0]]


def _score_documents(
    mixture: Mixture,
    tokens: int,
    smoothing: float,
    leave_own_out: bool,
    ids: list,
    *packed: bytes,
) -> list:
    (roles, lengths), (distinct_counts,), ranks = map(unpack_numbers, packed)
    counts = distinct_counts[np.array(ranks)]
    if leave_own_out:
        tokens = tokens - np.repeat(lengths * (roles != _UNSEEN), lengths)
    unigram_probs = (counts[0] + smoothing) / (
        tokens + smoothing * (mixture.vocabulary + 1)
    )
    mixture_probs = mixture.probabilities(
        _compute_ngram_estimates(counts, lengths, tokens)
    )[-1]
    per_token = (
        (counts[0] > 0).astype(np.int64),
        np.log10(unigram_probs),
        np.log10(mixture_probs),
    )
    sums = (np.add.reduceat(values, offsets(lengths)[:-1]) for values in per_token)
    return [ids, roles != _UNSEEN, lengths, *sums]
