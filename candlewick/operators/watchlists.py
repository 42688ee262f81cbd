"""Watchlists: user-entered symbols and moving average lengths, one list per deployment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    lit,
    max_by,
    split,
    struct,
    transform,
    when,
)

from candlewick.frames import skew_join
from candlewick.functions.means import MAX_LENGTH
from candlewick.functions.symbols import clean_symbol
from candlewick.operators.own_lengths import (
    SETTING_COLUMNS,
    compute_crossover_per_setting,
    parse_length,
)
from candlewick.operators.signals import BUY, DEFAULT_LENGTHS, MODEL_VERSION_FORMAT


def members(watchlists: DataFrame) -> DataFrame:
    """Explode each watchlist into one row per distinct ``symbol``, keeping its other columns."""
    cleaned_symbols = transform(split("symbols", ","), clean_symbol)
    distinct_symbols = array_distinct(array_remove(cleaned_symbols, ""))
    return watchlists.withColumn("symbol", explode(distinct_symbols)).drop("symbols")


def symbol_universe(watchlists: DataFrame) -> DataFrame:
    """Return each distinct watched symbol with the number of ``lists`` that contain it."""
    return members(watchlists).groupBy("symbol").agg(count("*").alias("lists"))


def invalid_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return watchlists with invalid lengths, with the raw values and a user-facing error message."""
    invalid_fields = [
        when(length.isNull(), name) for name, length in _lengths().items()
    ]
    error_suffix = lit(f" must be a whole number from 1 to {MAX_LENGTH}")
    return watchlists.filter(coalesce(*invalid_fields).isNotNull()).select(
        "watchlist_id",
        "fast_len",
        "slow_len",
        concat(concat_ws(" and ", *invalid_fields), error_suffix).alias("error"),
    )


def compute_watchlist_signals(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest signal and BUY bar count per watchlist and symbol, using the list's lengths.

    Each distinct combination of symbol and lengths is computed once. Invalid lists are skipped.
    """
    valid_watchlists = watchlists.withColumns(_lengths()).dropna(
        subset=["fast_len", "slow_len"]
    )
    entries = members(valid_watchlists)
    signal_struct = struct(col("date").alias("as_of"), "fast_ma", "slow_ma", "signal")
    signal_summaries = (
        compute_crossover_per_setting(bars, entries.select(*SETTING_COLUMNS).distinct())
        .groupBy(*SETTING_COLUMNS)
        .agg(
            max_by(signal_struct, "date").alias("latest"),
            count_if(col("signal") == BUY).alias("buy_bars"),
        )
    )
    return skew_join(entries, signal_summaries, SETTING_COLUMNS).select(
        "watchlist_id",
        "symbol",
        "latest.*",
        "buy_bars",
        format_string(MODEL_VERSION_FORMAT, "fast_len", "slow_len").alias(
            "model_version"
        ),
    )


def _lengths() -> dict[str, Column]:
    defaults = {"fast_len": DEFAULT_LENGTHS.fast, "slow_len": DEFAULT_LENGTHS.slow}
    return {
        name: when(col(name).isNull(), default).otherwise(parse_length(col(name)))
        for name, default in defaults.items()
    }
