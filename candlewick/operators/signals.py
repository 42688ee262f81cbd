"""Moving averages, the crossover signal and its next-day label.

All functions expect one bar per series and date. Window frames are row-based, so weekends and gaps
do not shorten them. A null close counts toward the frame size but is excluded from the mean.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, row_number, when

from candlewick.frames import keep_greatest, deduplicate_partitioned
from candlewick.functions.means import MAX_LENGTH, Mean, price_terms
from candlewick.operators.bars import (
    date_window,
    get_precedence_columns,
    cumulative_window,
)
from candlewick.schemas import (
    BAR_KEY,
    SIGNAL_KEY,
    SIGNAL_PRECEDENCE,
    SIGNAL_VALUES,
    SIGNALS,
)

BUY = "BUY"
SELL = "SELL"
MODEL_VERSION_FORMAT = "ma_%s_%s_v1"

FAST_MEAN = Mean("fast")
SLOW_MEAN = Mean("slow")
RUNNING_MEAN = Mean("running")


@dataclass(frozen=True)
class Lengths:
    """Window lengths, in bars, of the fast and slow moving averages. Either may be the larger."""

    fast: int = 20
    slow: int = 50

    def __post_init__(self) -> None:
        for length in (self.fast, self.slow):
            if type(length) is not int or not 1 <= length <= MAX_LENGTH:
                raise ValueError(
                    f"A length must be from 1 to {MAX_LENGTH}, not {length!r}"
                )

    @property
    def longest(self) -> int:
        """The number of bars a signal depends on."""
        return max(self.fast, self.slow)

    @property
    def model_version(self) -> str:
        """The model version stored with signals computed from these lengths."""
        return MODEL_VERSION_FORMAT % (self.fast, self.slow)


DEFAULT_LENGTHS = Lengths()


def to_signal(is_buy: Column) -> Column:
    """Return BUY where the condition is true, and SELL where it is false or null."""
    return when(is_buy, BUY).otherwise(SELL)


def crossover_columns(
    fast: Mean = FAST_MEAN, slow: Mean = SLOW_MEAN
) -> dict[str, Column]:
    """Build ``fast_ma``, ``slow_ma`` and ``signal``. Every bar gets a signal, not just crossovers."""
    signal = to_signal(fast.exceeds(slow))
    return {"fast_ma": fast.value(), "slow_ma": slow.value(), "signal": signal}


def with_running_mean(
    bars: DataFrame, window: WindowSpec, price: str = "close"
) -> DataFrame:
    """Add the ``RUNNING_MEAN`` columns, which represent the cumulative mean price."""
    running_window = cumulative_window(window)
    running_sums = [F.sum(term).over(running_window) for term in price_terms(price)]
    return bars.withColumns(dict(zip(RUNNING_MEAN.columns, running_sums)))


def with_trailing_means(
    bars: DataFrame,
    lengths: Mapping[Mean, int],
    window: WindowSpec,
    price: str = "close",
) -> DataFrame:
    """Add columns for trailing means of the given lengths, allowing partial frames at the start.

    Each uses a difference of running sums, as a sliding frame would be re-aggregated for every row.
    """
    columns = {}
    for mean, length in lengths.items():
        for name, running_column in zip(mean.columns, RUNNING_MEAN.columns):
            columns[name] = col(running_column) - lag(running_column, length, 0).over(
                window
            )
    return (
        with_running_mean(bars, window, price)
        .withColumns(columns)
        .drop(*RUNNING_MEAN.columns)
    )


def moving_average(bars: DataFrame, length: int) -> DataFrame:
    """Add ``moving_average``: the mean close of the symbol's last ``length`` bars."""
    with_means = with_trailing_means(
        bars, {FAST_MEAN: Lengths(fast=length).fast}, date_window()
    )
    return with_means.withColumn("moving_average", FAST_MEAN.value()).drop(
        *FAST_MEAN.columns
    )


def with_crossover(
    bars: DataFrame,
    lengths: Lengths = DEFAULT_LENGTHS,
    *series_columns: str,
    price: str = "close",
) -> DataFrame:
    """Add ``fast_ma``, ``slow_ma`` and ``signal``, partitioned by symbol and any ``series_columns``."""
    with_means = with_trailing_means(
        bars,
        {FAST_MEAN: lengths.fast, SLOW_MEAN: lengths.slow},
        date_window(*series_columns),
        price,
    )
    return with_means.withColumns(crossover_columns()).drop(
        *FAST_MEAN.columns, *SLOW_MEAN.columns
    )


def next_signal(window: WindowSpec, *, label_lone_row: bool = True) -> Column:
    """Return the next row's signal, falling back to the current signal on the last row.

    This uses future data, so it is a label for training or evaluation and never a forecast.
    """
    fallback = col("signal")
    if not label_lone_row:
        fallback = when(row_number().over(window) > 1, fallback)
    return coalesce(lead("signal").over(window), fallback)


def with_signal_columns(
    bars: DataFrame, lengths: Lengths, *series_columns: str, label_lone_row: bool = True
) -> DataFrame:
    """Add all signal table columns except ``load_ts``."""
    return with_crossover(bars, lengths, *series_columns).withColumns(
        {
            "as_of": col("date"),
            "next_day_signal": next_signal(
                date_window(*series_columns), label_lone_row=label_lone_row
            ),
            "model_version": lit(lengths.model_version),
        }
    )


def ma_crossover(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS, *, label_lone_row: bool = True
) -> DataFrame:
    """Return one signal row per bar, in the signal table's schema without ``load_ts``."""
    signals = with_signal_columns(bars, lengths, label_lone_row=label_lone_row)
    return signals.select(*SIGNAL_KEY, *SIGNAL_VALUES)


def batch_crossover(
    batches: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute signals for each conformed batch independently, as a load without history would."""
    dated_bars = batches.filter(col("date").isNotNull())
    bars = deduplicate_partitioned(
        dated_bars, ("batch_id", *BAR_KEY), get_precedence_columns("close")
    )
    return with_signal_columns(bars, lengths, "batch_id", label_lone_row=False).select(
        "batch_id", *SIGNAL_KEY, *SIGNAL_VALUES, col("load_ts").alias("bar_load_ts")
    )


def get_latest_batch_signals(signals: DataFrame) -> DataFrame:
    """Deduplicate :func:`batch_crossover` output, keeping the most recently loaded row per key."""
    latest = keep_greatest(
        signals, SIGNAL_KEY, ("bar_load_ts", "batch_id", *SIGNAL_VALUES)
    )
    return latest.select(*SIGNAL_KEY, *SIGNAL_VALUES)


def deduplicate_signals(versions: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per signal key, dropping rows with a null ``as_of``."""
    dated_signals = versions.filter(col("as_of").isNotNull())
    return deduplicate_partitioned(dated_signals, SIGNAL_KEY, SIGNAL_PRECEDENCE).select(
        *SIGNALS.names
    )


def as_of_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ``as_of``."""
    return Window.partitionBy("symbol").orderBy("as_of")
