"""Ordinal regression (cumulative link, proportional odds) on a bounded sample of sparse rows."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_ENTRIES_PER_BATCH = 1 << 19
_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix with `height` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return self._product(weights, self.columns, self.rows, self.height)

    def transposed_times(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector, returning `num_columns` values."""
        return self._product(weights, self.rows, self.columns, num_columns)

    def _product(
        self,
        vector: np.ndarray,
        input_indices: np.ndarray,
        output_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        total = np.zeros(size)
        for start in range(0, len(input_indices), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            products = vector.take(input_indices[batch]) * self.values[batch]
            total += np.bincount(output_indices[batch], products, size)
        return total


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def chi_squared_scales(
    features: SparseRows, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the square root of each feature's chi-squared statistic (presence versus label).

    Scaling by these values regularises the few predictive words less than the uninformative ones.
    """
    presence = features._replace(values=features.values != 0)
    observed = np.array(
        [
            presence.transposed_times(labels == label, num_features)
            for label in np.unique(labels)
        ]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return np.sqrt(((observed - expected) ** 2 / (expected + 1)).sum(axis=0))


def fit_cumulative_link(
    features: SparseRows, labels: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Fit the model and return `num_features` weights, ascending thresholds and a convergence flag.

    The model is P(label > k) = sigmoid(features @ weights - thresholds[k]), where `labels` are
    consecutive integers from 0. Fitting maximises the log-likelihood minus `penalty` / 2 times the
    squared L2 norm of the weights. Threshold increments are parameterised in log space to keep the
    thresholds ordered.
    """
    is_active = np.bincount(features.columns, minlength=num_features) > 0
    column_map = np.cumsum(is_active, dtype=np.int32) - 1
    features = features._replace(columns=column_map[features.columns])
    num_thresholds = int(labels.max())
    num_active = int(is_active.sum())

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[num_thresholds:], np.cumsum(
            np.append(params[0], np.exp(params[1:num_thresholds]))
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        logit_above = scores - edges[labels + 1]
        logit_below = edges[labels] - scores
        # P(label) = sigmoid(-logit_above) * sigmoid(-logit_below) * (1 - exp(-interval width)).
        width_factor = np.maximum(-np.expm1(-np.diff(edges)), 1e-12)[labels]
        loss = np.sum(
            np.logaddexp(0, logit_above)
            + np.logaddexp(0, logit_below)
            - np.log(width_factor)
        )
        p_above = sigmoid(logit_above)
        p_below = sigmoid(logit_below)
        width_grad = 1 / width_factor - 1
        edge_grad = np.bincount(labels, p_below + width_grad, num_thresholds + 2)
        edge_grad -= np.bincount(labels + 1, p_above + width_grad, num_thresholds + 2)
        increment_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        weight_grad = (
            features.transposed_times(p_above - p_below, num_active) + penalty * weights
        )
        return loss + penalty / 2 * weights @ weights, np.concatenate(
            [increment_grad, weight_grad]
        )

    best_params, converged = minimise(
        loss_and_gradient, np.zeros(num_thresholds + num_active)
    )
    weights = np.zeros(num_features)
    weights[is_active], thresholds = unpack(best_params)
    return weights, thresholds, converged


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise `objective` with L-BFGS and return the solution and a convergence flag.

    `objective` must return both its value and its gradient.
    """
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        with np.errstate(over="ignore", invalid="ignore"):
            while not (trial := objective(params + step))[0] <= value + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if improvement <= _TOLERANCE * abs(value):
            return params, True
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params, False


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
