"""Parse numbers and categories from raw string columns without failing on malformed values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

MISSING_CATEGORY = "NA"

# An ASCII decimal with optional sign, exponent and surrounding spaces. A plain cast would also accept
# NaN, Infinity, hexadecimal floats and type suffixes such as 1d.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_finite(value: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Adding zero normalizes -0.0 to 0.0."""
    return when(is_finite(value), value + 0.0)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Return null if it is malformed, or infinity on overflow."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null."""
    return finite(parse_decimal(text))


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, truncating toward zero. Return null if malformed or out of range."""
    return parse_decimal(text).try_cast("int")


def is_empty(text: Column) -> Column:
    """Return true for null or empty strings."""
    return text.isNull() | (text == "")


def is_blank(text: Column) -> Column:
    """Return true for null, empty or space-only strings."""
    return is_empty(trim(text))


def fill_missing(category: Column) -> Column:
    """Replace a null or empty category with ``NA``, merging it with any existing ``NA`` category."""
    return when(is_empty(category), MISSING_CATEGORY).otherwise(category)
