"""Sampling, bootstrapping and batching. Samples are deterministic for a given seed, regardless of file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from tallynet.functions.draws import binomial, poisson, uniform
from tallynet.operators.counts import CountTable, count_assignments
from tallynet.workspace import ensure_min_partitions


def _validate_rate(rate: float) -> None:
    if not 0 <= rate <= 1:
        raise ValueError(f"the sample rate must lie between 0 and 1, not {rate}")


def sample_by_key(
    df: DataFrame, key: str, rate: float = 1.0, seed: int = 0
) -> DataFrame:
    """Sample each value of ``key`` with probability ``rate``, keeping all rows for the sampled keys."""
    _validate_rate(rate)
    return df if rate == 1 else df.where(uniform(seed, key) < rate)


def sample_counts(counts: CountTable, rate: float = 1.0, seed: int = 0) -> CountTable:
    """Return the count table after sampling each observation, including duplicates, with probability ``rate``.

    An assignment seen n times gets a Binomial(n, rate) count, so only one draw per assignment is needed.
    """
    _validate_rate(rate)
    if rate == 1:
        return counts
    sampled_count = (
        binomial(col("n"), rate, uniform(seed, *counts.by, *counts.variables))
        if rate
        else lit(0)
    )
    return count_assignments(
        counts.frame.withColumn("n", sampled_count),
        counts.variables,
        counts.by,
        weight="n",
    )


def bootstrap_counts(
    counts: CountTable, num_resamples: int, seed: int = 0
) -> CountTable:
    """Return counts for Poisson bootstrap resamples, identified by the extra grouping column ``resample``.

    Giving every observation a Poisson(1) weight gives an assignment seen n times a Poisson(n) count, so
    the resamples are drawn from the count table without rescanning the observations.
    """
    if num_resamples < 1:
        raise ValueError(f"at least one resample is needed, not {num_resamples}")
    keys = [*counts.by, *counts.variables]
    replicated = ensure_min_partitions(counts.frame).selectExpr(
        "*",
        f"xxhash64({', '.join(keys)}) AS _key",
        f"explode(sequence(1, {num_resamples})) AS resample",
    )
    resampled = replicated.withColumn(
        "n", poisson(col("n"), uniform(seed, "_key", "resample"))
    )
    return count_assignments(
        resampled, counts.variables, [*counts.by, "resample"], weight="n"
    )


def batch_number(df: DataFrame, order_col: str, num_batches: int) -> Column:
    """Return a zero-based index that splits ``df`` into roughly equal batches by ascending ``order_col``."""
    if num_batches < 1:
        raise ValueError(f"at least one batch is needed, not {num_batches}")
    upper_bounds = df.agg(
        percentile_approx(
            order_col, [(batch + 1) / num_batches for batch in range(num_batches)], 100
        )
    ).scalar()
    return sum(
        (
            when(col(order_col) > upper_bounds[batch], 1).otherwise(0)
            for batch in range(num_batches - 1)
        ),
        lit(0),
    )
