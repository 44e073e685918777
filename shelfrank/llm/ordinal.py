"""Cumulative-link ordinal regression on sparse features.

Given a weight vector w and increasing thresholds t, the probability of a label above k is
sigmoid(w @ x - t[k]). With two classes this reduces to logistic regression.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MIN_GAP = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(label > k) for each score and each threshold index k."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix, labels: np.ndarray, lasso: float = 0.5, ridge: float = 0.02
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood, for consecutive labels from 0.

    Weights are constrained to be non-negative, so harmless text can't cancel out positive evidence.
    """
    counts = np.bincount(labels)
    num_features = features.shape[1]
    cum_counts = np.cumsum(counts)[:-1]
    prior_thresholds = np.log(cum_counts / (len(labels) - cum_counts))
    if not len(cum_counts):
        return np.zeros(num_features), prior_thresholds

    initial = np.concatenate(
        [np.zeros(num_features), np.diff(prior_thresholds, prepend=0)]
    )
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(len(cum_counts) - 1, _MIN_GAP)]
    )
    squared_norms = np.bincount(features.columns, features.values**2, num_features)
    curvature = (
        np.concatenate([squared_norms, np.full(len(cum_counts), len(labels))]) / 4
        + ridge
    )
    objective = make_ordinal_objective(features, labels, lasso, ridge)
    solution = _minimize(
        objective, np.maximum(initial, lower_bounds), lower_bounds, curvature
    )
    return solution[:num_features], np.cumsum(solution[num_features:])


def make_ordinal_objective(
    features: SparseMatrix, labels: np.ndarray, lasso: float, ridge: float
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Return a function that computes the penalized negative log-likelihood and its gradient."""
    counts = np.bincount(labels)
    num_features = features.shape[1]
    features_t = features.transposed()

    # Parameters are the weights, the first threshold, then the gaps between successive thresholds,
    # so lower bounds are enough to keep the thresholds ordered.
    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:num_features]
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(parameters[num_features:]), [np.inf]]
        )
        scores = features @ weights
        logit_above = scores - cutpoints[labels + 1]
        logit_below = cutpoints[labels] - scores
        gaps = np.diff(cutpoints)[1:-1]
        loss = np.logaddexp(0, logit_above).sum() + np.logaddexp(0, logit_below).sum()
        loss += (lasso + ridge / 2 * weights) @ weights - counts[1:-1] @ np.log(
            -np.expm1(-gaps)
        )

        p_above = _sigmoid(logit_above)
        p_below = _sigmoid(logit_below)
        cutpoint_grad = (
            np.bincount(labels, p_below)[1:] - np.bincount(labels, p_above)[:-1]
        )
        gap_grad = np.cumsum(cutpoint_grad[::-1])[::-1]
        gap_grad[1:] += counts[1:-1] * np.exp(-gaps) / np.expm1(-gaps)
        return loss, np.concatenate(
            [features_t @ (p_above - p_below) + lasso + ridge * weights, gap_grad]
        )

    return loss_and_gradient


def _minimize(
    objective: Callable,
    initial: np.ndarray,
    lower_bounds: np.ndarray,
    curvature: np.ndarray,
) -> np.ndarray:
    """Minimize by accelerated projected gradient descent, with backtracking and restarts."""
    best = initial
    lookahead = initial
    best_loss = np.inf
    step_size = 1.0
    num_steps = 0
    for _ in range(500):
        loss, gradient = objective(lookahead)
        while True:
            step = (
                np.maximum(lookahead - step_size * gradient / curvature, lower_bounds)
                - lookahead
            )
            new_loss, _ = objective(lookahead + step)
            if (
                new_loss
                <= loss + gradient @ step + curvature @ step**2 / (2 * step_size) + 1e-9
            ):
                break
            step_size /= 2
        if abs(best_loss - new_loss) < 1e-7 * new_loss:
            break
        if new_loss > best_loss:
            lookahead, num_steps = best, 0
            continue
        previous = best
        best = lookahead + step
        best_loss = new_loss
        lookahead = np.maximum(
            best + num_steps / (num_steps + 3) * (best - previous), lower_bounds
        )
        step_size = step_size * 1.1
        num_steps = num_steps + 1
    return best


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
