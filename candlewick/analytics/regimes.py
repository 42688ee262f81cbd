"""Signal analytics: latest state, crossover events, regimes and prediction accuracy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    year,
)

from candlewick.functions.numbers import positive_or_null
from candlewick.operators.bars import date_window, cumulative_window, with_price_ratio
from candlewick.operators.signals import BUY, DEFAULT_LENGTHS, Lengths, with_crossover


def signal_history(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Add moving averages, ``signal`` and ``previous_signal`` (null on a symbol's first bar)."""
    signals_df = with_crossover(bars, lengths)
    return signals_df.withColumn("previous_signal", lag("signal").over(date_window()))


def signal_changed() -> Column:
    """Return whether the signal changed on a :func:`signal_history` row (null on the first bar)."""
    return col("signal") != col("previous_signal")


def latest_signal_board(
    symbols: DataFrame, bars: DataFrame, today: date, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return each symbol's latest signal, its regime start date and its age in days.

    Symbols with no bars are included with null values.
    """
    signal_struct = struct(
        col("date").alias("as_of"), "close", "fast_ma", "slow_ma", "signal"
    )
    last_change_date = F.max(when(signal_changed(), col("date")))
    latest_df = (
        signal_history(bars.join(symbols, "symbol", "left_semi"), lengths)
        .groupBy("symbol")
        .agg(
            max_by(signal_struct, "date").alias("latest"),
            coalesce(last_change_date, F.min("date")).alias("since"),
        )
    )
    age_days = datediff(lit(today), "latest.as_of").alias("age_days")
    return symbols.join(latest_df, "symbol", "left").select(
        "symbol", "latest.*", "since", age_days
    )


def crossover_events(
    bars: DataFrame,
    lengths: Lengths = DEFAULT_LENGTHS,
    horizons: Sequence[int] = (5, 20),
) -> DataFrame:
    """Return the bars where the signal changes, with forward price growth over each horizon."""
    price = positive_or_null(col("adj_close"))
    growth_cols = {
        f"growth_{n}": lead(price, n).over(date_window()) / price for n in horizons
    }
    events_df = (
        signal_history(bars, lengths).withColumns(growth_cols).filter(signal_changed())
    )
    return events_df.select(
        "symbol", col("date").alias("as_of"), "signal", *growth_cols
    )


def signal_regimes(bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> DataFrame:
    """Return one trade per contiguous run of a signal, exiting on the next run's first bar."""
    regimes_df = (
        signal_history(bars, lengths)
        .withColumn(
            "regime", count_if(signal_changed()).over(cumulative_window(date_window()))
        )
        .groupBy("symbol", "regime", "signal")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            min_by(positive_or_null(col("adj_close")), "date").alias("entry_price"),
        )
        .select("symbol", "start_date", "end_date", "signal", "bars", "entry_price")
    )
    exit_price = lead("entry_price").over(
        Window.partitionBy("symbol").orderBy("start_date")
    )
    growth = col("exit_price") / col("entry_price")
    return regimes_df.withColumn("exit_price", exit_price).withColumn("growth", growth)


def prediction_accuracy(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Measure how often the signal predicts the next bar's direction, per symbol and year.

    An unchanged price does not count as "up". ``label_kept`` counts the rows whose label (the next
    bar's signal) equals the current signal.
    """
    outcomes_df = with_crossover(with_price_ratio(bars), lengths).withColumns(
        {
            "up": lead("ratio").over(date_window()) > 1,
            "kept": lead("signal").over(date_window()) == col("signal"),
        }
    )
    is_buy = col("signal") == BUY
    is_up = col("up")
    return (
        outcomes_df.filter(is_up.isNotNull())
        .groupBy("symbol", year("date").alias("year"))
        .agg(
            count_if(is_buy & is_up).alias("buy_up"),
            count_if(is_buy & ~is_up).alias("buy_not_up"),
            count_if(~is_buy & is_up).alias("sell_up"),
            count_if(~is_buy & ~is_up).alias("sell_not_up"),
            (count_if(is_buy == is_up) / count("*")).alias("hit_rate"),
            count_if("kept").alias("label_kept"),
        )
    )


def adjusted_signal_conflicts(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return the bars whose signal differs when closes are adjusted for splits and dividends."""
    adjusted_df = with_crossover(bars, lengths, price="adj_close")
    comparison_df = with_crossover(
        adjusted_df.withColumnRenamed("signal", "adjusted_signal"), lengths
    )
    return comparison_df.filter(col("signal") != col("adjusted_signal")).select(
        "symbol",
        col("date").alias("as_of"),
        "close",
        "adj_close",
        "signal",
        "adjusted_signal",
    )
