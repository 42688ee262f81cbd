"""Compute the minimal set of signal rows to upsert, so that jobs rewrite few partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from candlewick.frames import full_outer_join, estimate_num_partitions
from candlewick.functions.conditions import all_of
from candlewick.functions.means import Mean
from candlewick.operators.bars import date_window, with_load_ts
from candlewick.operators.signals import (
    FAST_MEAN,
    SLOW_MEAN,
    Lengths,
    as_of_window,
    crossover_columns,
    ma_crossover,
    next_signal,
    with_trailing_means,
    with_signal_columns,
)
from candlewick.schemas import (
    BAR_KEY,
    SIGNAL_KEY,
    SIGNAL_PRECEDENCE,
    SIGNAL_VALUES,
    SIGNALS,
)


def compute_label_corrections(signals: DataFrame) -> DataFrame:
    """Return the stored signal rows with an incorrect next-day label, with the label corrected."""
    labelled = signals.withColumn("label", next_signal(as_of_window()))
    mislabelled = labelled.filter(~col("label").eqNullSafe(col("next_day_signal")))
    return mislabelled.withColumn("next_day_signal", col("label")).select(
        *SIGNALS.names
    )


def compute_pending_signals(
    prices: DataFrame,
    signals: DataFrame,
    lengths: Lengths,
    now: datetime,
    label_by_bars: bool = False,
) -> DataFrame:
    """Return the rows to upsert to sync the signal table with the price table.

    Signals are computed from the price history for bars flagged ``renew`` and bars with no signal.
    Other signal rows keep their values. Labels come from the next signal row, or from the next bar
    for ``renew`` bars when ``label_by_bars`` is set. Only new or changed rows are returned.
    """
    stored = signals.select(
        "symbol", col("as_of").alias("date"), struct(*SIGNAL_PRECEDENCE).alias("stored")
    )
    force_recompute = col("renew")
    has_bar = col("renew").isNotNull()
    bars = prices.select(*BAR_KEY, "close", "renew")
    joined = full_outer_join(
        bars, stored, BAR_KEY, estimate_num_partitions(bars, stored)
    )
    recomputed = with_load_ts(
        with_signal_columns(joined.withColumn("has_bar", has_bar), lengths, "has_bar"),
        now,
    )

    use_recomputed = has_bar & (force_recompute | col("stored").isNull())
    merged = recomputed.withColumns(
        {
            name: when(use_recomputed, col(name)).otherwise(col("stored")[name])
            for name in SIGNAL_PRECEDENCE
        }
    )
    next_bar_label = when(force_recompute & lit(label_by_bars), col("next_day_signal"))
    labelled = merged.withColumn(
        "next_day_signal", coalesce(next_bar_label, next_signal(date_window()))
    )
    is_unchanged = all_of(
        *(col(name).eqNullSafe(col("stored")[name]) for name in SIGNAL_VALUES)
    )
    return labelled.filter(~is_unchanged).select(*SIGNALS.names)


def find_mismatched_signals(
    bars: DataFrame, signals: DataFrame, lengths: Lengths
) -> DataFrame:
    """Recompute signals from full ``bars`` histories; return those missing or different in ``signals``."""
    signal_values = struct(*SIGNAL_VALUES)
    recomputed = ma_crossover(
        bars.repartition(estimate_num_partitions(bars), "symbol"), lengths
    )
    joined = recomputed.join(
        signals.select(*SIGNAL_KEY, signal_values.alias("stored")),
        list(SIGNAL_KEY),
        "left",
    )
    return joined.filter(~signal_values.eqNullSafe(col("stored"))).drop("stored")


def find_symbols_missing_signals(progress: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the symbols that have no signals or whose ``last_date`` is after their latest signal."""
    last_signal_dates = signals.groupBy("symbol").agg(
        F.max("as_of").alias("last_signal")
    )
    is_missing_signals = col("last_signal").isNull() | (
        col("last_date") > col("last_signal")
    )
    return (
        progress.join(last_signal_dates, "symbol", "left")
        .filter(is_missing_signals)
        .select("symbol")
    )


def compute_changed_signals(
    bars: DataFrame, batch: DataFrame, lengths: Lengths
) -> DataFrame:
    """Return the signal rows inserted or updated by merging ``batch`` into ``bars``.

    Both inputs must be unique by symbol and date. ``change`` is "insert" or "update". Averages are
    compared exactly, so resubmitting a bar with the same close produces no row.
    """
    existing = bars.select(
        *BAR_KEY, col("close").alias("old_close"), lit(True).alias("existed")
    )
    incoming = batch.select(
        *BAR_KEY, col("close").alias("new_close"), lit(True).alias("sent")
    )
    merged_close = when(col("sent"), col("new_close")).otherwise(col("old_close"))
    merged = full_outer_join(existing, incoming, BAR_KEY).withColumn(
        "close", merged_close
    )

    old_fast = Mean("old_fast")
    old_slow = Mean("old_slow")
    old_window = date_window("existed")
    with_old_signals = (
        with_trailing_means(
            merged,
            {old_fast: lengths.fast, old_slow: lengths.slow},
            old_window,
            "old_close",
        )
        .withColumns(crossover_columns(old_fast, old_slow))
        .withColumns(
            {"old_signal": col("signal"), "old_label": next_signal(old_window)}
        )
    )
    with_new_signals = (
        with_trailing_means(
            with_old_signals,
            {FAST_MEAN: lengths.fast, SLOW_MEAN: lengths.slow},
            date_window(),
        )
        .withColumns(crossover_columns())
        .withColumn("next_day_signal", next_signal(date_window()))
    )
    is_insert = col("existed").isNull()
    is_unchanged = (
        FAST_MEAN.equals(old_fast)
        & SLOW_MEAN.equals(old_slow)
        & (col("signal") == col("old_signal"))
        & (col("next_day_signal") == col("old_label"))
    )
    changes = with_new_signals.filter(is_insert | ~is_unchanged).withColumns(
        {
            "as_of": col("date"),
            "model_version": lit(lengths.model_version),
            "change": when(is_insert, "insert").otherwise("update"),
        }
    )
    return changes.select(*SIGNAL_KEY, *SIGNAL_VALUES, "change")
