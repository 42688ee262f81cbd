"""Market-wide analytics by date. Each query is reduced map-side before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    percentile_approx,
    row_number,
    trunc,
    when,
)

from candlewick.analytics.regimes import signal_changed, signal_history
from candlewick.operators.bars import cumulative_window, with_price_ratio
from candlewick.operators.signals import BUY, DEFAULT_LENGTHS, Lengths

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def market_breadth(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Count BUY signals, crossovers, advancers and decliners per date.

    ``balance`` is the advance-decline line: the running total of advancers minus decliners.
    """
    is_buy = col("signal") == BUY
    daily_df = (
        signal_history(with_price_ratio(bars), lengths)
        .groupBy("date")
        .agg(
            count("*").alias("symbols"),
            count_if(is_buy).alias("buy_symbols"),
            count_if(signal_changed() & is_buy).alias("turned_buy"),
            count_if(signal_changed() & ~is_buy).alias("turned_sell"),
            count_if(col("ratio") > 1).alias("risers"),
            count_if(col("ratio") < 1).alias("fallers"),
        )
    )
    # An unpartitioned window is safe here: it has one row per date, like a single symbol's window.
    advance_decline = F.sum(col("risers") - col("fallers")).over(
        cumulative_window(Window.orderBy("date"))
    )
    return daily_df.withColumn("balance", advance_decline)


def top_movers(bars: DataFrame, places: int = 10) -> DataFrame:
    """Return the top gainers and losers for each date, breaking ties by ascending symbol.

    Spark pushes the rank limit down to each input partition before the shuffle by date.
    """
    ratio = col("ratio")
    movers_df = with_price_ratio(bars).filter(ratio != 1)
    sort_key = when(ratio > 1, -ratio).otherwise(ratio)
    rank = row_number().over(
        Window.partitionBy("date", "side").orderBy(sort_key, "symbol")
    )
    return (
        movers_df.withColumn("side", when(ratio > 1, "gain").otherwise("loss"))
        .select(
            "date",
            "side",
            rank.alias("place"),
            "symbol",
            (ratio - 1).alias("daily_return"),
        )
        .filter(col("place") <= places)
    )


def return_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of daily returns per month, with rank error at most ``1 / accuracy``."""
    approx_quantiles = percentile_approx(
        col("ratio") - 1, list(QUANTILES.values()), accuracy
    )
    monthly_df = (
        with_price_ratio(bars)
        .filter(col("ratio").isNotNull())
        .groupBy(trunc("date", "month").alias("month"))
        .agg(count("*").alias("n"), approx_quantiles.alias("estimates"))
    )
    quantile_cols = [
        col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return monthly_df.select("month", "n", *quantile_cols)
