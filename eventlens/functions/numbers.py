"""Strict checks that a text is a number of a given shape, as Column expressions.

Casting alone accepts spaces, signs and exponents that the source formats do
not allow; these checks pin the accepted shapes first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits only.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# A plain decimal: optional minus sign, ASCII digits, optional fraction; no spaces or separators.
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"
# A finite decimal with an optional sign and fraction, spaces around allowed; no exponent or separators.
SPACED_DECIMAL_TEXT = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"

# Epoch seconds of 0001-01-01T00:00:00Z and of 9999-12-31T23:59:59Z.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def integer_or_null(col: Column | str) -> Column:
    """The text as a 64-bit integer when it is one, else NULL (overflow included)."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_or_null(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """The text as a decimal when it is a plain decimal number, else NULL."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def finite_double_or_null(col: Column | str) -> Column:
    """The text as a double when it is a finite decimal number, spaces allowed around it."""
    c = _c(col)
    return F.when(c.rlike(SPACED_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def epoch_seconds_in_range(col: Column) -> Column:
    """True when the epoch second falls in years 1 to 9999."""
    return col.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)


def epoch_millis_in_range(col: Column) -> Column:
    """True when the epoch millisecond falls in years 1 to 9999."""
    return col.between(MIN_EPOCH_SECOND * 1000, MAX_EPOCH_SECOND * 1000 + 999)
