"""Technical indicators: relative strength index (RSI), average true range (ATR), Bollinger Bands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lag,
    least,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from candlewick.functions.conditions import all_of
from candlewick.functions.means import is_averageable
from candlewick.operators.bars import date_window, cumulative_window
from candlewick.operators.smoothing import with_exponential_smoothing
from candlewick.schemas import BAR_KEY


def technical_indicators(
    bars: DataFrame, period: int = 14, band_length: int = 20, band_width: float = 2.0
) -> DataFrame:
    """Compute RSI, ATR and Bollinger Bands for each bar with a valid high, low and close.

    Gains, losses and true ranges use Wilder's smoothing: each is seeded with the mean of its first
    ``period`` values, then updated with a smoothing factor of ``1 / period``. The bands are
    ``band_width`` standard deviations above and below the mean of the last ``band_length`` closes.
    ``rsi``, ``atr``, ``band_low`` and ``band_high`` are null during their warm-up periods.
    """
    high, low, close = price_cols = [col(name) for name in ("high", "low", "close")]
    prev_close = col("previous")
    step = col("step")
    valid_df = bars.filter(
        all_of(*((price > 0) & is_averageable(price) for price in price_cols))
    )
    band_window = date_window().rowsBetween(1 - band_length, Window.currentRow)
    row_num = row_number().over(date_window())
    windowed_df = valid_df.withColumns(
        {
            "previous": lag(close).over(date_window()),
            "step": row_num - period - 1,
            "middle": when(row_num >= band_length, avg(close).over(band_window)),
            "margin": band_width * stddev_pop(close).over(band_window),
        }
    )
    change_cols = {
        "gain": greatest(close, prev_close) - prev_close,
        "loss": prev_close - least(close, prev_close),
        "range": greatest(high, low, prev_close) - least(high, low, prev_close),
    }
    for name, change in change_cols.items():
        seed = avg(when(prev_close.isNotNull(), change)).over(
            cumulative_window(date_window())
        )
        change_cols[name] = when(step == 0, seed).when(step > 0, change)
    smoothing_inputs = {"up": col("gain"), "down": col("loss"), "atr": col("range")}
    return with_exponential_smoothing(
        windowed_df.withColumns(change_cols), step, 1 - 1 / period, **smoothing_inputs
    ).select(
        *BAR_KEY,
        try_divide(100 * col("up"), col("up") + col("down")).alias("rsi"),
        "atr",
        (col("middle") - col("margin")).alias("band_low"),
        (col("middle") + col("margin")).alias("band_high"),
    )
