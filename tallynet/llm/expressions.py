"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline the expression into every lambda that references it and evaluate it for each element.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def positions(array: Column, window: int = 1) -> Column:
    """Return the zero-based start index of every window of ``window`` consecutive array elements."""
    last_start = size(array) - window
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(F.array())


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one of the half-open ``(start, end)`` spans."""

    def add_span(acc: Column, span: Column) -> Column:
        added_length = greatest(
            span["end"] - greatest(span["start"], acc["reach"]), lit(0)
        )
        max_end = greatest(acc["reach"], span["end"])
        return struct(
            (acc["total"] + added_length).alias("total"), max_end.alias("reach")
        )

    initial_value = struct(lit(0).cast("long").alias("total"), lit(0).alias("reach"))
    return aggregate(sort_array(spans), initial_value, add_span)["total"]
