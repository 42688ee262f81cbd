"""Exponential moving average (EMA) crossover signal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from candlewick.functions.means import is_averageable
from candlewick.operators.bars import date_window, cumulative_window
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths, to_signal
from candlewick.operators.smoothing import with_exponential_smoothing

# The fast EMA must exceed the slow EMA by this relative margin, so that floating-point noise on a
# constant price does not trigger a signal.
MARGIN = 1e-9


def ema_crossover(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Compute both EMAs and the signal for every bar. An invalid close leaves them unchanged."""
    close = col("close")
    fast_ema = col("fast_ema")
    slow_ema = col("slow_ema")
    df = bars.withColumn("price", when(is_averageable(close), close))
    df = df.withColumn(
        "step", count("price").over(cumulative_window(date_window())) - 1
    )
    for name, length in (("fast_ema", lengths.fast), ("slow_ema", lengths.slow)):
        decay = (length - 1) / (length + 1)
        df = with_exponential_smoothing(df, col("step"), decay, **{name: col("price")})
    signal = to_signal(fast_ema - slow_ema > MARGIN * F.abs(slow_ema)).alias("signal")
    return df.select("symbol", col("date").alias("as_of"), fast_ema, slow_ema, signal)
