"""Cumulative-link ordinal regression on sparse features, with shared weights and grade thresholds.

`P(grade > k) = sigmoid(weights . x - thresholds[k])`. With two grades this is logistic regression.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_THRESHOLD_RIDGE = 1e-2
_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.count)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model with feature weights and increasing thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return each row's tail probabilities: `P(grade >= 1)`, `P(grade >= 2)`, and so on."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    features: SparseRows, num_features: int, labels: np.ndarray, ridge: float
) -> OrdinalModel:
    """Fit an ordinal regression model by maximum likelihood with a ridge (L2) penalty.

    `labels[i, g]` is the weight of grade `g` for row `i`, so soft labels are supported.
    """

    def to_thresholds(unconstrained: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [unconstrained[0], *(np.logaddexp(0, unconstrained[1:]) + 1e-9)]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        # P(grade g) = P(above threshold g - 1) * P(below threshold g) * (1 - exp(-threshold gap)).
        weights = params[:num_features]
        unconstrained = params[num_features:]
        thresholds = to_thresholds(unconstrained)
        margins = features.times(weights)[:, None] - thresholds
        gaps = np.diff(thresholds)
        below = labels[:, :-1]
        above = labels[:, 1:]
        between = labels[:, 1:-1].sum(axis=0)
        loss = (
            below * np.logaddexp(0, margins) + above * np.logaddexp(0, -margins)
        ).sum()
        loss -= between @ np.log(-np.expm1(-gaps))
        loss += (
            ridge * weights @ weights + _THRESHOLD_RIDGE * unconstrained @ unconstrained
        ) / 2

        grad_margins = below * sigmoid(margins) - above * sigmoid(-margins)
        grad_entries = grad_margins.sum(axis=1)[features.rows] * features.values
        grad_weights = (
            np.bincount(features.columns, grad_entries, num_features) + ridge * weights
        )
        grad_unconstrained = -grad_margins.sum(axis=0)[::-1].cumsum()[::-1]
        grad_unconstrained[1:] = (
            grad_unconstrained[1:] + between * np.exp(-gaps) / np.expm1(-gaps)
        ) * sigmoid(unconstrained[1:])
        return loss, np.concatenate(
            [grad_weights, grad_unconstrained + _THRESHOLD_RIDGE * unconstrained]
        )

    solution = _minimise_lbfgs(objective, np.zeros(num_features + labels.shape[1] - 1))
    return OrdinalModel(solution[:num_features], to_thresholds(solution[num_features:]))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. `objective` returns the loss and its gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_lbfgs_direction(gradient, history)
        if -(step @ gradient) <= 1e-7 * max(loss, 1):
            break
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            step @ gradient
        ):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
