"""Weighted shingling, probability Jaccard similarity and ProbMinHash (Ertl, 2020).

For weights x and y the similarity is the sum over shared shingles i of
1 / sum_j max(x[j] / x[i], y[j] / y[i]). If no shingle repeats, this is the standard Jaccard index.
"""

from collections.abc import Sequence
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfrank.llm.support.arrays import GOLDEN_RATIO_64, mix64, rolling_hashes
from shelfrank.llm.support.words import split_words

_MATRIX_CELLS = 2 << 20


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, each weighted by 1 + ln(count).

    Log scaling prevents a heavily repeated line from dominating the rest of the text.
    """

    shingles: np.ndarray
    weights: np.ndarray

    def digest(self) -> bytes:
        return blake2b(
            self.shingles.tobytes() + self.weights.tobytes(), digest_size=16
        ).digest()


def build_shingle_bags(texts: Sequence[str], width: int) -> list[ShingleBag]:
    """Build a bag of weighted `width`-word shingles for each text.

    A text with fewer words becomes a single shingle. If it has no words, its raw text is hashed.
    """
    words = split_words(texts)
    window_hashes = rolling_hashes(words.hashes, width)
    bags = []
    for text, (start, stop) in zip(texts, pairwise(words.bounds.tolist())):
        if stop - start >= width:
            shingles = window_hashes[start : stop - width + 1]
        elif stop > start:
            shingles = rolling_hashes(words.hashes[start:stop], stop - start)
        else:
            shingles = np.frombuffer(
                blake2b(text.encode(), digest_size=8).digest(), np.uint64
            )
        distinct, counts = np.unique_counts(shingles)
        bags.append(ShingleBag(distinct, 1 + np.log(counts)))
    return bags


def build_shingle_bags_batched(
    texts: Sequence[str], width: int, batch_size: int = 64
) -> list[ShingleBag]:
    """Run `build_shingle_bags` in batches to limit working memory."""
    batches = (
        texts[start : start + batch_size] for start in range(0, len(texts), batch_size)
    )
    return [bag for batch in batches for bag in build_shingle_bags(batch, width)]


def compute_signatures(bags: Sequence[ShingleBag], num_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures, with one shingle per bag and register.

    The probability that two bags agree in a register equals their similarity.

    Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a
    random register, which keeps the earliest shingle. A shingle stops once its arrival time exceeds
    the maximum over its bag's registers, so long texts need little more than one arrival per
    shingle. Active shingles advance together, in exponentially growing batches of arrivals.
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    weights = np.concatenate([bag.weights for bag in bags])
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.weights) for bag in bags])
    min_times = np.full(len(bags) * num_registers, np.inf)
    signatures = np.zeros(len(bags) * num_registers, np.uint64)

    last_arrivals = np.zeros(len(shingles))
    num_draws = 0
    while len(shingles):
        draw_ids = np.arange(
            num_draws + 1, num_draws + 1 + max(num_draws // 2, 1), dtype=np.uint64
        )[:, None]
        bits = mix64(shingles + draw_ids * np.uint64(GOLDEN_RATIO_64)).view(np.int64)
        wait_times = -np.log(((bits & 0xFFFFFFFFFF) + 0.5) * 2.0**-40)
        arrivals = last_arrivals + np.cumsum(wait_times, axis=0)
        times = (arrivals / weights).ravel()
        indices = (
            bag_ids * num_registers + (((bits >> 40) & 0xFFFFFF) * num_registers >> 24)
        ).ravel()
        np.minimum.at(min_times, indices, times)
        updated = np.flatnonzero(min_times[indices] == times)
        signatures[indices[updated]] = shingles[updated % len(shingles)]

        stop_times = min_times.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(times[-len(shingles) :] < stop_times[bag_ids])
        shingles = shingles[active]
        weights = weights[active]
        bag_ids = bag_ids[active]
        last_arrivals = arrivals[-1, active]
        num_draws = num_draws + len(draw_ids)
    return signatures.reshape(-1, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band."""
    positions = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)
    keys = (
        mix64(signatures ^ mix64(positions))
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
    )
    return keys.view(np.int64)


def probability_jaccard(a: ShingleBag, b: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity in O(n log n) time.

    Sorting by x / y splits each sum of maxima into a prefix sum and a suffix sum.
    """
    positions = np.searchsorted(b.shingles, a.shingles).clip(max=len(b.shingles) - 1)
    shared = b.shingles[positions] == a.shingles
    x = a.weights[shared]
    y = b.weights[positions[shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix = a.weights.sum() - np.cumsum(x)
    y_prefix = b.weights.sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix / x + y_prefix / y)).sum())


def similarity_upper_bounds(bags: Sequence[ShingleBag]) -> np.ndarray:
    """Return pairwise upper bounds on similarity, which are exact if no shingle repeats.

    If shared shingles make up fractions p and q of the two bags' weights, the bound is
    1 / (1/p + 1/q - 1).
    """
    fractions = np.concatenate([bag.weights / bag.weights.sum() for bag in bags])
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.weights) for bag in bags])
    shingles = np.concatenate([bag.shingles for bag in bags])
    order = np.argsort(shingles)
    doc_freqs = np.unique_counts(shingles).counts
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    overlap = np.full((len(bags), len(bags)), 1e-9, np.float32)
    chunk_size = max(min(_MATRIX_CELLS // len(bags), len(doc_freqs)), 1)
    for start in range(0, len(doc_freqs), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        weights = np.zeros((len(bags), chunk_size), np.float32)
        weights[bag_ids[order[chunk]], columns[chunk] - start] = fractions[order[chunk]]
        overlap += weights @ np.sign(weights).T
    return 1 / (1 / overlap + 1 / overlap.T - 1)
