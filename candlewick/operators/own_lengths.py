"""Crossover signals with data-driven window lengths, for many settings per symbol in one job."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, regexp_extract, when

from candlewick.frames import salted_join
from candlewick.functions.means import MAX_LENGTH
from candlewick.operators.bars import date_window, with_bar_number
from candlewick.operators.signals import (
    FAST_MEAN,
    MODEL_VERSION_FORMAT,
    RUNNING_MEAN,
    SLOW_MEAN,
    crossover_columns,
    with_running_mean,
)

SETTING_COLUMNS = ("symbol", "fast_len", "slow_len")


def parse_length(text: Column) -> Column:
    """Parse a length from ASCII digits, ignoring outer spaces; null if invalid or out of range."""
    length = when(text.rlike(r"\A *[0-9]+ *\z"), text.try_cast("int"))
    return when(length.between(1, MAX_LENGTH), length)


def parse_model_lengths(model_version: Column) -> dict[str, Column]:
    """Extract ``fast_len`` and ``slow_len`` from a model version; null if missing or invalid."""
    pattern = r"\A" + MODEL_VERSION_FORMAT % ("([0-9]+)", "([0-9]+)") + r"\z"
    return {
        "fast_len": parse_length(regexp_extract(model_version, pattern, 1)),
        "slow_len": parse_length(regexp_extract(model_version, pattern, 2)),
    }


def compute_crossover_per_setting(bars: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the moving averages and signal for each setting and each bar of its symbol.

    ``settings`` must have distinct rows with the ``SETTING_COLUMNS``, and may have additional key
    columns.

    ``lag`` only accepts a constant offset, so rows are partitioned by ``bar_no % length``. The
    previous row in a partition is then exactly ``length`` bars back, and subtracting its running
    sum gives the rolling sum. Running sums are computed once per symbol and shared by its settings.
    """
    running_totals = with_bar_number(with_running_mean(bars, date_window()))
    df = salted_join(settings, running_totals, "symbol")
    for mean, length_column in ((FAST_MEAN, "fast_len"), (SLOW_MEAN, "slow_len")):
        remainder = col("bar_no") % col(length_column)
        stride_window = Window.partitionBy(
            *settings.columns, "salt", "remainder"
        ).orderBy("bar_no")
        df = df.withColumn("remainder", remainder).withColumns(
            {
                name: col(running_column)
                - lag(running_column, 1, 0).over(stride_window)
                for name, running_column in zip(mean.columns, RUNNING_MEAN.columns)
            }
        )
    signal_columns = crossover_columns()
    return df.withColumns(signal_columns).select(
        *settings.columns, "date", *signal_columns
    )
