"""Vectorized quantiles of the beta distribution."""

from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_BISECTION_STEPS = 30
_MAX_TERMS = 2000
_TOLERANCE = 1e-9
# If both shape parameters exceed this cap they are scaled down, making bounds slightly conservative.
_MAX_CONCENTRATION = 1e5


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a Beta(alpha, beta) variable exceeds with probability `confidence`."""

    @arrow_udf("double")
    def lower_bound(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alphas.to_numpy(), betas.to_numpy(), 1 - confidence)
        )

    return lower_bound(alpha, beta)


def beta_quantile(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Compute the quantile at `probability` for each pair of positive shape parameters."""
    scale = np.minimum(_MAX_CONCENTRATION / np.minimum(a, b), 1)
    a = a * scale
    b = b * scale
    log_gamma = np.vectorize(lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    x = np.full(len(a), 0.5)
    for step in 0.25 / 2 ** np.arange(_BISECTION_STEPS):
        prefactor = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta)
        # The continued fraction converges quickly only in the lower tail; use symmetry for the upper.
        is_lower = x < (a + 1) / (a + b + 2)
        tail = prefactor * _beta_continued_fraction(
            *np.where(is_lower, [a, b, x], [b, a, 1 - x])
        )
        x += np.where(np.where(is_lower, tail, 1 - tail) < probability, step, -step)
    return x


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function using Lentz's method."""
    value = np.ones(len(x))
    c = np.ones(len(x))
    d = np.zeros(len(x))
    for term in range(1, _MAX_TERMS):
        m = term // 2
        factor = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        numerator = factor * x / ((a + term - 1) * (a + term))
        c, d = 1 + numerator / c, 1 / (1 + numerator * d)
        value *= c * d
        if np.all(np.abs(c * d - 1) < _TOLERANCE):
            break
    return 1 / (a * value)
