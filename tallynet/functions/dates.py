"""Strict date parsing. Invalid dates return null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    datediff,
    lit,
    lower,
    substring_index,
    when,
)

MONTHS = "january february march april may june july august september october november december".split()

# The Gregorian calendar has no year 0000.
_COMPACT_DATE = r"\A(?!0000)[0-9]{8}\z"
_LONG_DATE = r"\A[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}\z"


def _make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date with a cast, because format-based parsing depends on the session's time parser policy."""
    return concat_ws("-", year, month, day).try_cast("date")


def parse_compact_date(value: Column) -> Column:
    """Parse an integer or string of exactly eight digits as a ``yyyyMMdd`` date."""
    text = value.cast("string")
    return when(
        text.rlike(_COMPACT_DATE),
        _make_date(text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)),
    )


def day_diff(begin: Column, end: Column) -> Column:
    """Return the signed number of days from ``begin`` to ``end``, both in ``yyyyMMdd`` format."""
    return datediff(parse_compact_date(end), parse_compact_date(begin))


def parse_long_date(text: Column) -> Column:
    """Parse a date such as ``March 4, 1990``. The month name is case-insensitive."""
    month = array_position(lit(MONTHS), lower(substring_index(text, " ", 1)))
    day = substring_index(substring_index(text, ",", 1), " ", -1)
    return when(
        text.rlike(_LONG_DATE),
        _make_date(text.substr(-4, 4), month.cast("string"), day),
    )
