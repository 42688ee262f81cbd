"""Linear regression of the next return on the gap between the fast and slow moving averages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lead,
    log,
    regr_intercept,
    regr_slope,
    stddev_pop,
    when,
)

from candlewick.operators.bars import date_window, with_price_ratio
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths, with_crossover

# Minimum standard deviation of the gap. Anything smaller is rounding noise, so no line is fitted.
MIN_SPREAD = 1e-9


def next_return_regression(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS, min_examples: int = 30
) -> DataFrame:
    """Fit a per-symbol OLS regression of the next log return on the relative moving average gap."""
    fast_ma = col("fast_ma")
    slow_ma = col("slow_ma")
    examples = (
        with_crossover(with_price_ratio(bars), lengths)
        .withColumn("y", log(lead("ratio").over(date_window())))
        .filter((fast_ma > 0) & (slow_ma > 0) & col("y").isNotNull())
        .withColumn("x", fast_ma / slow_ma - 1)
    )
    has_variance = stddev_pop("x") >= MIN_SPREAD
    coefficients = examples.groupBy("symbol").agg(
        count("*").alias("examples"),
        when(has_variance, regr_slope("y", "x")).alias("slope"),
        when(has_variance, regr_intercept("y", "x")).alias("intercept"),
    )
    return coefficients.filter(col("examples") >= min_examples)
