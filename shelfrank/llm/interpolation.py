"""Deleted interpolation mixture model (Jelinek and Mercer, 1980), fitted with EM.

Order k assigns a token the probability w f + (1 - w) p, where f is the k-gram count divided by its
context count and p is the probability under order k - 1. Order 0 is uniform. The weight w depends
on the order and on the context's bucket, which is the bit length of the context count.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

BUCKETS = 64

# Pseudocount added to both outcomes to keep weights away from 0 and 1.
_PRIOR = 0.5


class Estimates(NamedTuple):
    """Maximum-likelihood estimates and context-count buckets, indexed by order and token."""

    frequencies: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, context_counts: np.ndarray) -> "Estimates":
        return cls(counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1])


@dataclass(frozen=True)
class Mixture:
    """Interpolation `weights`, indexed by order and bucket.

    `vocabulary` is the vocabulary size, excluding the single unknown token.
    """

    weights: np.ndarray
    vocabulary: int

    @classmethod
    def even(cls, order: int, vocab_size: int) -> "Mixture":
        return cls(np.empty(0), vocab_size).maximized(np.zeros((2, order, BUCKETS)))

    def probabilities(self, estimates: Estimates) -> list[np.ndarray]:
        """Return token probabilities for each order from 0 up; the last entry is the full model."""
        probs = [np.full(estimates.buckets.shape[1], 1 / (self.vocabulary + 1))]
        for weights, frequencies, buckets in zip(self.weights, *estimates):
            probs.append(probs[-1] + weights[buckets] * (frequencies - probs[-1]))
        return probs

    def expectations(self, estimates: Estimates) -> np.ndarray:
        """E-step: compute expected token counts by order and bucket.

        Index 0 holds the counts attributed to that order, and index 1 those for lower orders.
        """
        probs = self.probabilities(estimates)
        expected = np.zeros((2, *self.weights.shape))
        backoff_scale = 1 / probs.pop()
        for order in reversed(range(len(self.weights))):
            buckets = estimates.buckets[order]
            scale = backoff_scale * self.weights[order][buckets]
            backoff_scale -= scale
            expected[0, order] = np.bincount(
                buckets, scale * estimates.frequencies[order], BUCKETS
            )
            expected[1, order] = np.bincount(
                buckets, backoff_scale * probs[order], BUCKETS
            )
        return expected

    def maximized(self, expected: np.ndarray) -> "Mixture":
        """M-step: re-estimate weights from summed `expectations`. Unseen contexts get weight 0."""
        weights = (expected[0] + _PRIOR) / (expected.sum(axis=0) + 2 * _PRIOR)
        weights[:, 0] = 0
        return replace(self, weights=weights)
