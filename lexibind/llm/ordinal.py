"""Cumulative-link regression on sparse features, following McCullagh, "Regression Models for Ordinal Data" (1980).

A single weight vector scores each row. Given increasing thresholds, the model is
P(grade > k) = sigmoid(score - thresholds[k]).
"""

from typing import NamedTuple

import numpy as np

LEARNING_RATE = 1.0
ADAM_BETAS = (0.9, 0.99)
MIN_THRESHOLD_GAP = 0.01


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, returning one score per row."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.height)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k) for each row and grade k, plus a final column of zeros for k above the highest grade."""
    cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
    return _sigmoid(scores[:, None] - cutpoints)


def loss_gradient(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the summed negative log-likelihood with respect to the scores and thresholds.

    The probability of a grade between cutpoints a and b is s(x - a) s(b - x) (1 - exp(a - b)), where s is the
    sigmoid function. This form avoids catastrophic cancellation.
    """
    cutpoints = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower = cutpoints[ranks]
    upper = cutpoints[ranks + 1]
    p_below = _sigmoid(lower - scores)
    p_above = _sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    d_cutpoints = np.bincount(ranks, p_below + gap_term, len(cutpoints))
    d_cutpoints -= np.bincount(ranks + 1, p_above + gap_term, len(cutpoints))
    return p_above - p_below, d_cutpoints[1:-1]


def fit_cumulative_link(
    features: SparseRows, ranks: np.ndarray, n_features: int, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to zero-based ``ranks`` using full-batch Adam with an L1 (lasso) ``penalty``.

    L1 regularisation keeps only the few features that discriminate between grades, which prevents the model
    from overfitting to individual documents through rare words.
    """
    parameters = np.concatenate(
        (np.zeros(n_features), np.arange(ranks.max(initial=0)) - ranks.max(initial=0))
    )
    weights = parameters[:n_features]
    thresholds = parameters[n_features:]
    gaps = MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    beta1, beta2 = ADAM_BETAS
    for step in range(1, steps + 1):
        d_scores, d_thresholds = loss_gradient(
            features.times(weights), thresholds, ranks
        )
        d_weights = np.bincount(
            features.columns, d_scores[features.rows] * features.values, n_features
        )
        gradient = np.concatenate((d_weights, d_thresholds))
        first_moment += (1 - beta1) * (gradient - first_moment)
        second_moment += (1 - beta2) * (gradient**2 - second_moment)
        rates = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            / (np.sqrt(second_moment / (1 - beta2**step)) + 1e-8)
        )
        parameters -= rates * first_moment / (1 - beta1**step)
        weights -= np.clip(
            weights, -penalty * rates[:n_features], penalty * rates[:n_features]
        )
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return weights, thresholds


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
