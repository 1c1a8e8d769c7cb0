"""Cumulative-link (proportional odds) regression on sparse features.

All grades share one score, the weighted sum of the features. Ordered thresholds separate the grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Steps between working set refreshes. The working set contains only the columns with a non-zero weight,
# or whose gradient or momentum exceeds the L1 penalty in magnitude.
STEPS_PER_WORKING_SET = 10


class SparseMatrix(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, stored in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.n_rows
        ).astype(float)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )

    def only(self, column_mask: np.ndarray) -> SparseMatrix:
        selected = np.flatnonzero(column_mask[self.columns])
        return SparseMatrix(
            self.n_rows,
            self.rows[selected],
            self.columns[selected],
            self.values[selected],
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a matrix with ``P(grade >= k)`` in column ``k``. The first column is 1 and the last is 0."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh((scores[:, None] - cutpoints) / 2)


def fit_cumulative_link(
    features: SparseMatrix,
    n_columns: int,
    grades: np.ndarray,
    l1_penalty: float,
    steps: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that minimise the negative log-likelihood with an L1 penalty on the weights.

    ``grades`` must be 0-based, with at least two distinct values. The optimiser is Adam with soft thresholding.
    To stay ordered, the thresholds are parameterised as the first threshold and the logarithms of the gaps.
    """
    n_grades = grades.max() + 1
    row_indices = np.arange(len(grades))
    parameters = np.zeros(n_columns + n_grades - 1)
    weights = parameters[:n_columns]
    threshold_params = parameters[n_columns:]
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    working_set = features
    for step in range(1, steps + 1):
        gaps = np.exp(threshold_params[1:])
        tail_probs = tail_probabilities(
            working_set.times(weights), np.cumsum([threshold_params[0], *gaps])
        )
        prob_below = 1 - tail_probs[row_indices, grades]
        prob_above = tail_probs[row_indices, grades + 1]
        if step % STEPS_PER_WORKING_SET == 0:
            abs_grad = np.abs(features.column_sums(prob_above - prob_below, n_columns))
            working_set = features.only(
                (weights != 0)
                | (np.maximum(abs_grad, np.abs(momentum[:n_columns])) > l1_penalty)
            )
        weight_grad = working_set.column_sums(prob_above - prob_below, n_columns)
        threshold_grad = (
            np.bincount(grades, prob_below)[1:] - np.bincount(grades, prob_above)[:-1]
        )
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1]
        threshold_param_grad[1:] = gaps * (
            threshold_param_grad[1:] - np.bincount(grades)[1:-1] / np.expm1(gaps)
        )

        gradient = np.concatenate([weight_grad, threshold_param_grad])
        momentum += 0.1 * (gradient - momentum)
        variance += 0.1 * (gradient**2 - variance)
        # The penalty bounds the step size so that a weight with a vanishing gradient doesn't jump to zero.
        step_sizes = (
            0.5
            * min(step / 20, 1 - step / (steps + 1))
            / (np.sqrt(variance) + l1_penalty + 1e-6)
        )
        step_sizes[n_columns + 1 :] /= np.maximum(gaps, 1)
        parameters -= step_sizes * momentum
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes[:n_columns] * l1_penalty, 0
        )
    return weights, np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])
