"""String formatting for code lists, variable sets, factors and scores."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    col,
    concat,
    concat_ws,
    lit,
    translate,
    when,
)


def join_codes(codes: Column | str, separator: str = ",") -> Column:
    """Join an integer array into a delimited string: ``[1, 0, 2]`` becomes ``1,0,2``."""
    codes = col(codes) if isinstance(codes, str) else codes
    return array_join(codes.cast("array<string>"), separator)


def set_label(variables: Column | str) -> Column:
    """Format a variable set as a directory label: ``1-4``, or ``E`` for the empty set."""
    return when(array_size(variables) == 0, "E").otherwise(join_codes(variables, "-"))


def factor_label(node: Column, parents: Column) -> Column:
    """Format a factor as ``P(3|1,2)``, or ``P(3)`` for a node without parents."""
    parents_label = when(array_size(parents) > 0, join_codes(parents))
    return concat(
        lit("P("), concat_ws("|", node.cast("string"), parents_label), lit(")")
    )


def score_label(score: Column) -> Column:
    """Format a score to two decimal places with half-even rounding, which Spark's ``%.2f`` does not use."""
    return call_function("format_number", score, lit("0.00"))


def day_label(timestamp: Column) -> Column:
    """Format a timestamp as a one-day period label, such as ``20230126-20230126``."""
    day = translate(timestamp.cast("date").cast("string"), "-", "")
    return concat(day, lit("-"), day)
