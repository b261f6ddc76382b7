"""Convert encoded observations between packed and flattened schemas, and filter out malformed rows.

Stored observations have ``features ARRAY<INT>`` and ``target INT``. Operators use one column per
variable instead, named ``f0``, ``f1`` and so on. ``width`` is the number of variables; the last one is the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, bool_or, col, desc, expr, lit, when

COMPLETE = "complete"


def variable_columns(width: int) -> list[str]:
    return [f"f{variable}" for variable in range(width)]


def has_codes(length: int) -> Column:
    """Check whether ``features`` contains exactly ``length`` codes, all non-null."""
    not_null_checks = (
        f"get(features, {position}) IS NOT NULL" for position in range(length)
    )
    return expr(" AND ".join([f"array_size(features) <=> {length}", *not_null_checks]))


def is_complete(width: int) -> Column:
    """Check whether an observation has a code for every variable."""
    return has_codes(width - 1) & col("target").isNotNull()


def validation_status(width: int) -> Column:
    """Return an observation's first validation failure, or ``complete`` if it is valid."""
    return (
        when(col("features").isNull(), "no_features")
        .when(array_size("features") != width - 1, "wrong_width")
        .when(~has_codes(width - 1), "null_code")
        .when(col("target").isNull(), "no_target")
        .otherwise(COMPLETE)
    )


def unpack(df: DataFrame, length: int) -> DataFrame:
    """Add the first ``length`` elements of ``features`` as columns, using null for missing elements."""
    columns = enumerate(variable_columns(length))
    return df.selectExpr(
        "*", *(f"get(features, {position}) AS {name}" for position, name in columns)
    )


def flatten(observations_df: DataFrame, width: int) -> DataFrame:
    """Add one column per variable. The last one is the target, regardless of the length of ``features``."""
    return unpack(observations_df, width - 1).withColumn(
        variable_columns(width)[-1], col("target")
    )


def pack(
    df: DataFrame, variables: Sequence[str], split_target: bool = True
) -> DataFrame:
    """Replace the ``variables`` columns with a ``features`` array. If ``split_target``, the last becomes ``target``."""
    if split_target:
        packed_columns = {
            "features": array(*variables[:-1]),
            "target": col(variables[-1]),
        }
    else:
        packed_columns = {"features": array(*variables)}
    return df.withColumns(packed_columns).drop(
        *(name for name in variables if name not in packed_columns)
    )


def get_complete_rows(observations_df: DataFrame, width: int) -> DataFrame:
    """Return the complete observations, flattened."""
    return flatten(observations_df.where(is_complete(width)), width)


def get_incomplete_rows(observations_df: DataFrame, width: int) -> DataFrame:
    """Return the observations rejected by :func:`get_complete_rows`, with the reason in ``status``."""
    return observations_df.where(~is_complete(width)).withColumn(
        "status", validation_status(width)
    )


class WidthMismatchError(ValueError):
    """Raised when all rows of a dataset have the wrong width. ``found`` maps dataset labels to an observed width."""

    def __init__(self, actual_widths: Mapping[str | None, int], width: int):
        details = (
            f"{'' if label is None else f'of {label} '}have {actual}"
            for label, actual in sorted(actual_widths.items())
        )
        super().__init__(
            f"the rows {' and those '.join(details)} variables, but the model has {width}"
        )
        self.found = actual_widths


def mismatched_width(width: int) -> Column:
    """Aggregate to the maximum row width, or null if any row matches ``width`` or no row has features."""
    row_width = array_size("features") + 1
    return when(~bool_or(row_width == width), F.max(row_width))


def validate_width(
    observations_df: DataFrame, width: int, by: str | None = None
) -> None:
    """Raise :class:`WidthMismatchError` if all rows, or all rows in any ``by`` group, have the wrong width.

    Such data belongs to a different model. If at least one row has the expected width, the others are only treated as
    malformed, regardless of how many there are.
    """
    widths_df = observations_df.groupBy(by or lit(None).cast("string")).agg(
        mismatched_width(width).alias("other")
    )
    if mismatches := dict(widths_df.where("other IS NOT NULL").collect()):
        raise WidthMismatchError(mismatches, width)


def infer_width(observations_df: DataFrame) -> int | None:
    """Return the most common row width, preferring the larger on ties, or ``None`` if no row has features."""
    width_counts_df = (
        observations_df.where("features IS NOT NULL")
        .groupBy((array_size("features") + 1).alias("width"))
        .count()
    )
    return next(
        (
            width
            for width, _ in width_counts_df.orderBy(desc("count"), desc("width")).take(
                1
            )
        ),
        None,
    )
