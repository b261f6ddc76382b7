"""Tail probabilities of the chi-square distribution, which Spark SQL does not provide.

These are regularised incomplete gamma functions (Abramowitz and Stegun, 6.5.29 and 6.5.31). The smaller
tail is computed directly, so very small probabilities remain accurate.
"""

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRECISION = 1e-15


def _log_prefactor(shape: float, x: float) -> float:
    """Compute ``ln(x**shape * exp(-x) / gamma(shape))``. Stirling's series avoids cancellation for large shapes."""
    if shape < 100 or x < shape / 2:
        return shape * math.log(x) - x - math.lgamma(shape)
    relative_diff = (x - shape) / shape
    stirling_correction = 1 / (12 * shape) - 1 / (360 * shape**3)
    return (
        shape * (math.log1p(relative_diff) - relative_diff)
        + math.log(shape / math.tau) / 2
        - stirling_correction
    )


def _lower_series(shape: float, x: float) -> float:
    term = total = 1 / shape
    while term > total * _PRECISION:
        shape += 1
        term *= x / shape
        total += term
    return total


def _upper_continued_fraction(shape: float, x: float) -> float:
    """Evaluate the continued fraction by backward recurrence, doubling its depth until it converges."""
    previous, depth = math.inf, 16
    while True:
        tail = 0.0
        for level in range(depth, 0, -1):
            tail = level * (shape - level) / (x - shape + 2 * level + 1 + tail)
        value = 1 / (x - shape + 1 + tail)
        if math.isclose(value, previous, rel_tol=100 * _PRECISION):
            return value
        previous, depth = value, 2 * depth


def tails(chi: float, dof: float) -> tuple[float, float]:
    """Return the lower and upper tail probabilities at ``chi``. Both are NaN unless ``dof`` is positive and finite."""
    if math.isnan(chi) or not 0 < dof < math.inf:
        return math.nan, math.nan
    shape, x = dof / 2, chi / 2
    prefactor = math.exp(_log_prefactor(shape, x)) if 0 < x < math.inf else 0.0
    if prefactor == 0:
        return (0.0, 1.0) if x < shape else (1.0, 0.0)
    if x < shape + 1:
        lower = prefactor * _lower_series(shape, x)
        return lower, 1 - lower
    upper = prefactor * _upper_continued_fraction(shape, x)
    return 1 - upper, upper


def chi_square_tails(chi: Column, dof: Column) -> Column:
    """Return a struct of ``cdf`` and ``p_value``. Intended for tables with one row per test."""

    @pandas_udf("cdf double, p_value double")
    def tails_udf(chi_values: pd.Series, dof_values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(tails, chi_values, dof_values), columns=["cdf", "p_value"], dtype=float
        )

    return tails_udf(chi.cast("double"), dof.cast("double"))
