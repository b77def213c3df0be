"""Distributed maximum-likelihood estimation for models with a few positive parameters.

A model is a SQL expression for the per-row log-likelihood. Each pass over the data evaluates it at
enough parameter values to estimate the gradient and Hessian by finite differences, so Newton's
method needs about ten Spark jobs and no analytic gradients.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

logger = logging.getLogger(__name__)

# All three are distances in log-parameter space. The search bound is relative to the start point.
_FINITE_DIFF_STEP = 2e-3
_MAX_STEP_SIZE = 2.0
_SEARCH_BOUND = 15.0


@dataclass(frozen=True)
class FitResult:
    """Fitted parameters, convergence diagnostics and the number of rows excluded from the fit."""

    parameters: dict[str, float]
    mean_log_likelihood: float
    passes: int
    converged: bool
    left_out: int = 0

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the result as a single-row DataFrame with one column per parameter."""
        row = {**vars(self), **self.parameters}
        del row["parameters"]
        return spark.createDataFrame(pa.Table.from_pylist([row]))


class _QuadraticApproximation(NamedTuple):
    value: float
    slope: np.ndarray
    curvature: np.ndarray


def log_gamma(x: str) -> str:
    """Return SQL for the log-gamma of a positive double, accurate to 1e-8.

    Spark has no built-in, so this uses Stirling's series at x + 6 and the gamma recurrence.
    """
    z, pair = f"({x} + 6)", f"({x}) * ({x} + 5)"
    series = f"(1D / 12 - (1D / 360 - 1D / 1260 / {z} / {z}) / {z} / {z}) / {z}"
    rising_factorial = f"{pair} * ({pair} + 4) * ({pair} + 6)"
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"


def maximize_likelihood(
    df: DataFrame,
    log_likelihood: str,
    initial_values: Mapping[str, Sequence[float]],
    weight: str = "1",
    tolerance: float = 1e-6,
    max_passes: int = 60,
) -> FitResult:
    """Find the parameters that maximise the mean log-likelihood over a materialised `df`.

    Args:
        log_likelihood: SQL expression over the columns of `df` and the parameter names.
        initial_values: positive candidates per parameter. The search starts at the best combination.
        weight: SQL expression for the number of observations a row represents.
        tolerance: the search converges when the predicted gain of the next step is below this.
    """
    names = list(initial_values)

    def evaluate(points: np.ndarray) -> np.ndarray:
        trials = [
            {"trial": i, **dict(zip(names, np.exp(point)))}
            for i, point in enumerate(points)
        ]
        schema = (
            f"ARRAY<STRUCT<trial INT, {', '.join(f'{name} DOUBLE' for name in names)}>>"
        )
        means = (
            df.select("*", inline(from_json(lit(json.dumps(trials)), schema)))
            .groupBy("trial")
            .agg(expr(f"sum({weight} * ({log_likelihood})) / sum({weight})"))
        )
        mean_by_trial = dict(means.collect())
        return np.array([mean_by_trial.get(i) for i in range(len(points))], dtype=float)

    grid = np.log(list(product(*initial_values.values())))
    start = grid[np.argmax(np.nan_to_num(evaluate(grid), nan=-np.inf))]
    current = start
    approx = _estimate_derivatives(start, evaluate)
    passes = 2
    trust_radius = _MAX_STEP_SIZE
    converged = False
    while (
        np.isfinite(approx.curvature).all()
        and passes < max_passes
        and trust_radius > _FINITE_DIFF_STEP**2
    ):
        eigvals, eigvecs = np.linalg.eigh(approx.curvature)
        step = eigvecs @ (
            eigvecs.T @ approx.slope / np.maximum(np.abs(eigvals), tolerance)
        )
        if converged := bool(approx.slope @ step / 2 < tolerance):
            break
        step *= min(1.0, trust_radius / np.abs(step).max())
        candidate = np.clip(
            current + step, start - _SEARCH_BOUND, start + _SEARCH_BOUND
        )
        candidate_approx = _estimate_derivatives(candidate, evaluate)
        passes = passes + 1
        if candidate_approx.value > approx.value:
            current = candidate
            approx = candidate_approx
            trust_radius = min(2 * trust_radius, _MAX_STEP_SIZE)
        else:
            trust_radius = np.abs(step).max() / 4

    fit = FitResult(
        dict(zip(names, np.exp(current).tolist())),
        float(approx.value),
        passes,
        converged,
    )
    logger.log(logging.INFO if converged else logging.WARNING, "%s", fit)
    return fit


def _estimate_derivatives(
    point: np.ndarray, evaluate: Callable[[np.ndarray], np.ndarray]
) -> _QuadraticApproximation:
    """Return the value, gradient and Hessian, using central differences per axis and axis pair."""
    num_params = len(point)
    row_idx, col_idx = np.triu_indices(num_params, 1)
    basis = np.eye(num_params)
    offsets = _FINITE_DIFF_STEP * np.vstack([basis, basis[row_idx] + basis[col_idx]])
    values = evaluate(np.vstack([point, point + offsets, point - offsets]))
    forward, backward = np.split(values[1:], 2)
    second_derivs = (forward + backward - 2 * values[0]) / _FINITE_DIFF_STEP**2
    hessian = np.diag(second_derivs[:num_params])
    mixed_partials = (
        second_derivs[num_params:] - second_derivs[row_idx] - second_derivs[col_idx]
    ) / 2
    hessian[row_idx, col_idx] = hessian[col_idx, row_idx] = mixed_partials
    return _QuadraticApproximation(
        values[0], (forward - backward)[:num_params] / (2 * _FINITE_DIFF_STEP), hessian
    )
