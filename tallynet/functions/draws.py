"""Deterministic random sampling that depends only on a seed and a row key.

Results are stable across repartitioning and task retries. Counts use inverse transform sampling on the exact CDF,
regardless of the mean or number of trials.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, shiftrightunsigned, xxhash64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform sample in [0, 1) from the top 53 bits of a hash of the seed and keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def random_bit(seed: int, *keys: Column | str) -> Column:
    """Return 0 or 1 with equal probability."""
    return (uniform(seed, *keys) < 0.5).cast("int")


def poisson(mean: Column, uniform_sample: Column) -> Column:
    """Convert a :func:`uniform` sample to a Poisson sample with a positive integer ``mean``."""

    def pmf_ratios(rate: int) -> tuple[np.ndarray, np.ndarray]:
        support = _truncated_support(rate)
        return support, rate / support[1:]

    return _sample_inverse_cdf(pmf_ratios, mean, uniform_sample)


def binomial(trials: Column, success_prob: float, uniform_sample: Column) -> Column:
    """The number of ``trials`` that succeed at a ``rate`` strictly between 0 and 1, from a :func:`uniform` draw."""

    def pmf_ratios(num_trials: int) -> tuple[np.ndarray, np.ndarray]:
        support = _truncated_support(num_trials * success_prob, num_trials)
        return support, (num_trials - support[:-1]) / support[1:] * success_prob / (
            1 - success_prob
        )

    return _sample_inverse_cdf(pmf_ratios, trials, uniform_sample)


def _truncated_support(mean: float, max_count: float = math.inf) -> np.ndarray:
    """Return the support, excluding tails whose total probability is below the resolution of a 53-bit sample."""
    half_width = 10 * math.sqrt(mean) + 30
    return np.arange(
        int(max(mean - half_width, 0)), int(min(mean + half_width, max_count)) + 1
    )


def _sample_inverse_cdf(
    pmf_ratios: Callable[[int], tuple[np.ndarray, np.ndarray]],
    dist_param: Column,
    uniform_sample: Column,
) -> Column:
    """Sample by inverting the CDF. ``pmf_ratios`` maps a parameter to the support and ratios ``P(k) / P(k - 1)``."""

    @pandas_udf("long")
    def inverse_cdf_udf(params: pd.Series, uniform_samples: pd.Series) -> pd.Series:
        samples = np.zeros(len(params), np.int64)
        uniforms = uniform_samples.to_numpy()
        for param, row_indices in params.groupby(params).indices.items():
            support, ratios = pmf_ratios(param)
            log_weights = np.append(0, np.cumsum(np.log(ratios)))
            cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
            samples[row_indices] = support[
                np.searchsorted(cum_weights, uniforms[row_indices] * cum_weights[-1])
            ]
        return pd.Series(samples)

    return inverse_cdf_udf(dist_param, uniform_sample)
