"""Date conversions for strings, epoch times and timestamps, independent of session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    unix_date,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = SECONDS_PER_DAY * 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_EPOCH = date(1970, 1, 1)
_MIN_EPOCH_DAY = (date.min - _EPOCH).days
_MAX_EPOCH_DAY = (date.max - _EPOCH).days

_PADDED_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_UNPADDED_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def parse_date(text: Column, *, padded: bool = True) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null if it is not a valid date.

    With ``padded=False``, single-digit months and days are accepted, as in manually entered dates.
    """
    return when(
        text.rlike(_PADDED_DATE_PATTERN if padded else _UNPADDED_DATE_PATTERN),
        text.try_cast("date"),
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, exactly for every 64-bit integer."""
    quotient = call_function("div", dividend, lit(divisor))
    return quotient - (dividend % divisor < 0).cast("long")


def epoch_date(epoch_time: Column, units_per_day: Column) -> Column:
    """Convert epoch seconds or milliseconds to a UTC date; null outside the years 1 to 9999."""
    epoch_day = floor(epoch_time / units_per_day)
    return when(
        epoch_day.between(_MIN_EPOCH_DAY, _MAX_EPOCH_DAY),
        date_from_unix_date(epoch_day.try_cast("int")),
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def midnight_millis(date_col: Column) -> Column:
    """Return the epoch milliseconds of 00:00 UTC on the given date."""
    return unix_date(date_col).cast("long") * MILLIS_PER_DAY


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are interpreted as UTC, not as local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)
