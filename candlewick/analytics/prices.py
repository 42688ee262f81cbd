"""Per-symbol price analytics: OHLCV resampling, returns, drawdowns and 52-week ranges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    stddev_samp,
    struct,
    trunc,
    try_sum,
    unix_date,
    when,
)

from candlewick.functions.numbers import positive_or_null, is_positive
from candlewick.operators.bars import date_window, cumulative_window, with_price_ratio
from candlewick.schemas import BAR_KEY

PERIODS = ("week", "month", "year")
DAYS_IN_52_WEEKS = 364


def period_bars(bars: DataFrame) -> DataFrame:
    """Resample to weekly, monthly and yearly OHLCV bars, ignoring invalid values per column."""

    def date_if_valid(price_col: str) -> Column:
        return when(is_positive(col(price_col)), col("date"))

    period_structs = [
        struct(lit(period).alias("period"), trunc("date", period).alias("period_start"))
        for period in PERIODS
    ]
    return (
        bars.select("*", inline(array(*period_structs)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            min_by("open", date_if_valid("open")).alias("open"),
            F.max(positive_or_null(col("high"))).alias("high"),
            F.min(positive_or_null(col("low"))).alias("low"),
            max_by("close", date_if_valid("close")).alias("close"),
            try_sum(when(col("volume") >= 0, col("volume"))).alias("volume"),
            count("*").alias("bars"),
        )
    )


def returns_and_volatility(bars: DataFrame, length: int = 20) -> DataFrame:
    """Compute daily returns and their rolling sample standard deviation over ``length`` bars."""
    returns_df = with_price_ratio(bars).select(
        *BAR_KEY, (col("ratio") - 1).alias("daily_return")
    )
    rolling_window = date_window().rowsBetween(1 - length, Window.currentRow)
    return returns_df.withColumn(
        "volatility", stddev_samp("daily_return").over(rolling_window)
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum adjusted-close drawdown, with peak, trough and recovery dates."""
    price = col("adj_close")
    bar_date = col("date")
    running_peak_df = bars.filter(is_positive(price)).withColumn(
        "peak", F.max(price).over(cumulative_window(date_window()))
    )
    drawdown_struct = struct((price / col("peak")).alias("level"), bar_date, "peak")
    reached_peak = price >= col("worst.peak")
    is_recovered = (
        reached_peak & (bar_date > col("worst.date")) & (col("worst.level") < 1)
    )
    return (
        running_peak_df.withColumn(
            "worst", F.min(drawdown_struct).over(Window.partitionBy("symbol"))
        )
        .groupBy("symbol")
        .agg(
            (1 - F.min("worst.level")).alias("drawdown"),
            F.min(when(reached_peak, bar_date)).alias("peak_date"),
            F.min("worst.date").alias("trough_date"),
            F.min(when(is_recovered, bar_date)).alias("recovery_date"),
        )
    )


def yearly_range(bars: DataFrame) -> DataFrame:
    """Compute the 52-week high and low for each valid close, and flag new highs and lows.

    A sliding window frame would be rescanned for every row. Instead, dates are bucketed into
    52-week blocks, so each frame is a prefix of the current block plus a suffix of the previous
    one, and both reduce to a running min or max. To provide the suffix, each bar is replicated
    into the next block with ``lent`` set to 1 (van Herk, 1992).
    """
    close = col("close")
    epoch_day = unix_date("date")
    is_replica = col("lent") == 1
    block_window = Window.partitionBy("symbol", "block")
    prefix_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def aggregate_blocks(agg_fn: Callable[[Column], Column]) -> tuple[Column, Column]:
        current_block_close = when(~is_replica, close)
        prev_block_close = when(is_replica, close)
        return agg_fn(current_block_close).over(prefix_window), agg_fn(
            prev_block_close
        ).over(suffix_window)

    extrema_df = (
        bars.filter(is_positive(close))
        .withColumn("lent", explode(lit([0, 1])))
        .withColumn("block", floor(epoch_day / DAYS_IN_52_WEEKS) + col("lent"))
        .withColumn("offset", pmod(epoch_day, lit(DAYS_IN_52_WEEKS)))
        .withColumns(
            {
                "top": greatest(*aggregate_blocks(F.max)),
                "bottom": least(*aggregate_blocks(F.min)),
            }
        )
        .filter(~is_replica)
    )
    return extrema_df.select(
        *BAR_KEY,
        close,
        greatest(close, "top").alias("high_52w"),
        least(close, "bottom").alias("low_52w"),
        (close > coalesce("top", close)).alias("new_high"),
        (close < coalesce("bottom", close)).alias("new_low"),
    )


def calendar_aligned_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill the last valid close to every calendar day in each symbol's date range."""
    days_to_next_bar = coalesce(
        datediff(lead("date").over(date_window()), "date"), lit(1)
    )
    valid_df = bars.filter(is_positive(col("close"))).withColumn(
        "days", days_to_next_bar
    )
    return valid_df.withColumn(
        "age", explode(sequence(lit(0), col("days") - 1))
    ).select(
        "symbol",
        date_add("date", "age").alias("date"),
        "close",
        col("date").alias("source_date"),
        (col("age") > 0).alias("filled"),
    )
