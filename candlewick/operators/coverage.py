"""Compute the date range to fetch for each symbol and split it into download requests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    least,
    lit,
    posexplode,
    sequence,
    upper,
    when,
)

from candlewick.frames import prepare_lookup
from candlewick.functions.dates import midnight_millis, parse_date, utc_date
from candlewick.functions.symbols import BITCOIN

# Default start dates for symbols with no stored bars.
HISTORY_START = date(2015, 1, 1)
BITCOIN_HISTORY_START = date(2017, 1, 1)

BARS_PER_PAGE = 1000


def get_last_dates(prices: DataFrame) -> DataFrame:
    """Return the latest stored date for each symbol as ``last_date``."""
    return prices.groupBy("symbol").agg(F.max("date").alias("last_date"))


def compute_freshness(symbols: DataFrame, prices: DataFrame, today: date) -> DataFrame:
    """Return the last stored date and its lag in days for each watched or stored symbol."""
    watched = symbols.select("symbol", lit(True).alias("watched"))
    return watched.join(get_last_dates(prices), "symbol", "full").select(
        "symbol",
        col("watched").isNotNull().alias("watched"),
        "last_date",
        datediff(lit(today), "last_date").alias("days_behind"),
    )


def get_window_starts(symbols: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each symbol's ``start_date``: the day after its last stored bar, or the default."""
    symbol = col("symbol")
    default_start = when(symbol == BITCOIN, BITCOIN_HISTORY_START).otherwise(
        HISTORY_START
    )
    return symbols.join(get_last_dates(prices), "symbol", "left").select(
        symbol, coalesce(date_add("last_date", 1), default_start).alias("start_date")
    )


def build_fetch_windows(
    symbols: DataFrame,
    prices: DataFrame,
    today: date,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the inclusive date range to fetch per symbol, omitting symbols that are up to date.

    ``start`` and ``end`` override the first missing date and ``today`` for all symbols.
    """
    if start:
        start_dates = symbols.select("symbol", lit(start).alias("start_date"))
    else:
        start_dates = get_window_starts(symbols, prices)
    return start_dates.withColumn("end_date", lit(end or today)).filter(
        is_nonempty_window()
    )


def build_request_windows(requests: DataFrame) -> DataFrame:
    """Parse the date range of each backfill request. Both dates are null if either is invalid.

    An empty end date defaults to the UTC date on which the request was made.
    """
    end_text = col("end_text")
    start = parse_date(col("start_text"), padded=False)
    parsed_end = parse_date(end_text, padded=False)
    end = when(end_text != "", parsed_end).otherwise(utc_date(col("requested_at")))
    return requests.select(
        "request_id",
        upper("symbol").alias("symbol"),
        when(end.isNotNull(), start).alias("start_date"),
        when(start.isNotNull(), end).alias("end_date"),
    )


def is_nonempty_window() -> Column:
    """Check whether a window contains at least one day."""
    return col("start_date") <= col("end_date")


def in_window() -> Column:
    """Check whether a row's ``date`` is between its ``start_date`` and ``end_date``, inclusive."""
    return col("date").between(col("start_date"), col("end_date"))


def clip_to_window(bars: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the bars that fall within one of their symbol's windows."""
    ranges = windows.select(
        col("symbol").alias("window_symbol"), "start_date", "end_date"
    )
    join_condition = (col("symbol") == col("window_symbol")) & in_window()
    return bars.join(prepare_lookup(ranges), join_condition, "left_semi")


def split_into_pages(windows: DataFrame, size: int = BARS_PER_PAGE) -> DataFrame:
    """Split windows into pages of at most ``size`` days that cover each day exactly once."""
    if size < 1:
        raise ValueError(f"A page must hold at least one bar, not {size}")
    offsets = sequence(lit(0), datediff("end_date", "start_date"), lit(size))
    pages = windows.filter(is_nonempty_window()).select(
        "*", posexplode(offsets).alias("page", "offset")
    )
    page_start = date_add("start_date", "offset")
    page_end = least(date_add(page_start, size - 1), "end_date")
    return pages.select(
        *windows.drop("start_date", "end_date").columns,
        "page",
        page_start.alias("page_start"),
        page_end.alias("page_end"),
        midnight_millis(page_start).alias("start_ms"),
        midnight_millis(page_end).alias("end_ms"),
    )
