"""Column expressions for dependence test statistics and odds."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_multiply,
    when,
)

# Contingency table cells compare integer percentages. Smoothing avoids division by zero when the expected value is 0.
PERCENT_SCALE = 100
SMOOTHING = 0.0001


def whole_percent(part: Column, whole: Column, scale: int = PERCENT_SCALE) -> Column:
    """Return ``part / whole`` as a percentage rounded half up. Float division runs first, so 29 / 200 gives 14."""
    return floor(scale * (part / whole) + 0.5).cast("int")


def expected_count(group: Column, part: Column, whole: Column) -> Column:
    """Compute ``group * part / whole`` rounded half up, using decimal arithmetic to keep large counts exact."""
    group, part, whole = (count.cast("decimal(18,0)") for count in (group, part, whole))
    return call_function("div", (group + group) * part + whole, whole + whole)


def chi_term(expected: Column, actual: Column, smoothing: float = SMOOTHING) -> Column:
    """Compute one cell's contribution to the smoothed chi-square statistic."""
    residual = actual - expected + smoothing
    return residual * residual / (expected + smoothing)


def domain_size(variables: Column, cardinalities: Column) -> Column:
    """Return the number of value combinations of ``variables``, as a double to avoid integer overflow."""
    return aggregate(
        variables, lit(1.0), lambda size, variable: size * cardinalities[variable]
    )


def exact_domain_size(
    variables: Column, cardinalities: Column, factor: Column | int = 1
) -> Column:
    """Return :func:`domain_size` times an integer ``factor`` as an exact decimal, or null if it exceeds 38 digits."""
    initial_value = lit(factor).cast("decimal(38,0)")
    return aggregate(
        variables,
        initial_value,
        lambda size, variable: try_multiply(size, cardinalities[variable]),
    )


def normalized_score(chi: Column, size: Column, actual_sum: Column) -> Column:
    """Normalize a chi-square statistic similarly to Cramer's V. Return null if the cells sum to less than 2."""
    divisor = least(greatest(lit(1.0), size - 1), actual_sum - 1)
    return when(actual_sum >= 2, sqrt(chi / divisor))


def meets_threshold(score: Column, threshold: Column | float) -> Column:
    """Return true if the score is at least the threshold. Null scores return false."""
    return coalesce(score >= threshold, lit(False))


def odds(weight: Column, rivals: Column) -> Column:
    """Compute ``weight / rivals``. A null denominator gives infinity, and 0 / 0 gives NaN."""
    return (
        when(rivals > 0, weight / rivals)
        .when(rivals.isNull() | (weight > 0), math.inf)
        .otherwise(math.nan)
    )
