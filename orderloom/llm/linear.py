"""Fit a linear model with a cumulative logit link to a bounded sample.

With ordered grades this is ordinal regression. With two grades it is logistic regression.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Keeps the thresholds finite when some or all grades have no training examples.
_THRESHOLD_PENALTY = 1e-2
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with `values` at the indices in `rows` and `columns`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.height
        )

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector.take(self.rows), width)


@dataclass(frozen=True)
class CumulativeLink:
    """A cumulative logit model: `P(grade > k) = logistic(features @ weights - thresholds[k])`."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_chances(self, features: SparseRows) -> np.ndarray:
        """Return P(grade >= 1), P(grade >= 2), and so on for each row."""
        return _logistic(features.times(self.weights)[:, None] - self.thresholds)


def fit_cumulative_link(
    batches: Sequence[tuple[SparseRows, np.ndarray]],
    width: int,
    grades: int,
    penalty: float,
) -> CumulativeLink:
    """Maximize the log-likelihood minus an L2 term of `penalty` times half the sum of squared weights.

    Each of the `batches` pairs a feature matrix with a target matrix holding each row's weight for each grade.
    The gaps between thresholds are fitted in log space, which keeps the thresholds ordered.
    """
    middle_counts = sum(
        (targets.sum(axis=0) for _, targets in batches), np.zeros(grades)
    )[1:-1]
    l2_penalties = np.append(
        np.full(width, penalty), np.full(grades - 1, _THRESHOLD_PENALTY)
    )

    def build_model(parameters: np.ndarray) -> CumulativeLink:
        increments = np.append(parameters[width], np.exp(parameters[width + 1 :]))
        return CumulativeLink(parameters[:width], np.cumsum(increments))

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        # A grade's probability factors into P(above lower threshold), P(below upper threshold) and a term in their gap.
        model = build_model(parameters)
        gaps = np.exp(parameters[width + 1 :])
        gradient = l2_penalties * parameters
        threshold_gradient = np.zeros(grades - 1)
        loss = gradient @ parameters / 2 - middle_counts @ np.log(-np.expm1(-gaps))
        for features, targets in batches:
            margins = features.times(model.weights)[:, None] - model.thresholds
            above, below = targets[:, 1:], targets[:, :-1]
            loss += np.sum(
                above * np.logaddexp(0, -margins) + below * np.logaddexp(0, margins)
            )
            margin_gradient = (above + below) * _logistic(margins) - above
            gradient[:width] += features.transposed_times(
                margin_gradient.sum(axis=1), width
            )
            threshold_gradient -= margin_gradient.sum(axis=0)
        increment_gradient = np.cumsum(threshold_gradient[::-1])[::-1]
        gradient[width] += increment_gradient[0]
        gradient[width + 1 :] += gaps * (
            increment_gradient[1:] - middle_counts / np.expm1(gaps)
        )
        return loss, gradient

    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        return build_model(
            _minimize(compute_loss_and_gradient, np.zeros(width + grades - 1))
        )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize `objective` with L-BFGS and a backtracking line search, until the expected decrease is negligible."""
    (loss, gradient), history = objective(point), deque(maxlen=20)
    while True:
        direction, alphas = -gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        if history:
            step, gradient_delta = history[-1]
            direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - gradient_delta @ direction / (step @ gradient_delta)
            ) * step

        while (expected_decrease := -gradient @ direction) > _TOLERANCE * max(loss, 1):
            next_loss, next_gradient = objective(point + direction)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return point
        if direction @ (next_gradient - gradient) > 0:
            history.append((direction, next_gradient - gradient))
        point = point + direction
        loss = next_loss
        gradient = next_gradient
