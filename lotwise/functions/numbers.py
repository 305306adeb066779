"""Numeric expressions that return null on invalid input instead of an error, NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, try_divide, when

_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check for a finite, positive value, using comparisons that push down to the Parquet scan."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(is_finite(value), value)


def finite_or(value: Column | str, default: float | None) -> Column:
    """Replace null, NaN and infinite values with ``default``."""
    return finite(value).otherwise(default)


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to at most ``high``, then to at least ``low``. Nulls are preserved."""
    value = as_column(value)
    return when(value.isNotNull(), greatest(least(value, lit(high)), lit(low)))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number, returning null for any other input.

    A plain cast would also accept ``1d``, ``0x1p3`` and ``Infinity``.
    """
    text = as_column(text)
    return when(text.rlike(_DECIMAL_NUMBER), finite(text.try_cast("double")))
