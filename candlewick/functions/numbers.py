"""Numeric parsing for feed data and price validation.

Spark's casts accept formats that are invalid in a feed (``1d``, ``0x1p3``, ``inf``), so strings
are validated against a regex first. None of these functions raise in ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, get, rint, shiftright, when

_NUMBER_PATTERN = (
    r" *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity) *+"
)
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"
_LONG_RANGE = 2.0**63


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity as a double; null if invalid.

    Leading and trailing spaces are ignored.
    """
    return when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), text.try_cast("double"))


def are_numbers(texts: Column, count: int) -> Column:
    """Check whether :func:`parse_number` accepts every element of an array of ``count`` strings."""
    return array_join(texts, ",", "null").rlike(
        rf"\A{','.join([_NUMBER_PATTERN] * count)}\z"
    )


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, ignoring surrounding spaces; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def round_volume(volume: Column) -> Column:
    """Round a double half to even; null if the result does not fit a signed 64-bit integer."""
    in_range = (volume >= -_LONG_RANGE) & (volume < _LONG_RANGE)
    return when(in_range, rint(volume).try_cast("long"))


def is_finite(value: Column) -> Column:
    """Check whether the value is finite; null if it is null.

    NaN returns false because Spark orders it above infinity.
    """
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and greater than zero; null if it is null."""
    return (value > 0) & (value < math.inf)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return when(is_positive(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the inclusive range ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sorted_median(values: Column) -> Column:
    """Return a sorted array's median, averaging the middle two for an even size; null if empty."""
    size = array_size(values)
    return (
        get(values, shiftright(size - 1, 1)) / 2 + get(values, shiftright(size, 1)) / 2
    )
