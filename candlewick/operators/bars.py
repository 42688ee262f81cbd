"""Conform bars to the stored schema and deduplicate them to one row per symbol and date.

A symbol can have any number of bar versions, but at most 366 distinct dates per year. Per-symbol
window functions therefore run after deduplication, which bounds their partition size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, greatest, lag, least, lit, row_number, upper

from candlewick import schemas
from candlewick.frames import deduplicate_partitioned
from candlewick.functions.conditions import all_of
from candlewick.functions.dates import as_utc
from candlewick.functions.numbers import (
    positive_or_null,
    is_positive,
    parse_number,
    round_volume,
)
from candlewick.schemas import BAR_KEY, BAR_PRECEDENCE, BAR_VALUES


def date_window(*partition_columns: str) -> WindowSpec:
    """Return a window partitioned by symbol and any additional columns, ordered by date."""
    return Window.partitionBy("symbol", *partition_columns).orderBy("date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def coerce_volume(df: DataFrame) -> DataFrame:
    """Convert a raw ``volume`` to a long, rounding half to even. Invalid values become null."""
    if df.schema["volume"].dataType == schemas.LONG:
        return df
    volume = col("volume")
    parsed = df.withColumn("volume", parse_number(volume.cast("string")))
    return parsed.withColumn("volume", round_volume(volume))


def conform_bars(batch: DataFrame, *kept: str) -> DataFrame:
    """Conform a batch to the price table schema, with the ``kept`` columns first. Keeps all rows.

    Raises ``ValueError`` if the batch is missing any of the table's columns.
    """
    schemas.require_columns(batch, schemas.PRICES)
    conformed = coerce_volume(batch).withColumn("symbol", upper("symbol"))
    return conformed.select(*kept, *schemas.PRICES.names)


def with_load_ts(df: DataFrame, now: datetime) -> DataFrame:
    """Add the same ``load_ts`` to all rows of a run."""
    return df.withColumn("load_ts", lit(as_utc(now)))


def get_precedence_columns(*columns: str) -> tuple[str, ...]:
    """Return the shortest ``BAR_PRECEDENCE`` prefix covering ``columns``, for column pruning."""
    return BAR_PRECEDENCE[: max(map(BAR_PRECEDENCE.index, columns)) + 1]


def deduplicate_bars(versions: DataFrame, *columns: str) -> DataFrame:
    """Keep the highest-precedence version of each bar, partitioned by symbol.

    Drops rows with a null date and selects the given value columns, or all of them by default.
    """
    columns = columns or (*BAR_VALUES, "load_ts")
    dated = versions.filter(col("date").isNotNull())
    deduplicated = deduplicate_partitioned(
        dated, BAR_KEY, get_precedence_columns(*columns)
    )
    return deduplicated.select(*BAR_KEY, *columns)


def with_bar_number(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, the 1-based row number of each symbol's bars in date order."""
    return bars.withColumn("bar_no", row_number().over(date_window()).cast("long"))


def with_price_ratio(bars: DataFrame) -> DataFrame:
    """Add ``ratio``, the adjusted close divided by the previous one; null unless both are valid."""
    price = positive_or_null(col("adj_close"))
    return bars.withColumn("ratio", price / lag(price).over(date_window()))


def has_invalid_range() -> Column:
    """Check whether all OHLC prices are valid but high is not their max or low is not their min."""
    prices = [col(name) for name in ("open", "high", "low", "close")]
    bad_range = (col("high") < greatest(*prices)) | (col("low") > least(*prices))
    return all_of(bad_range, *map(is_positive, prices))
