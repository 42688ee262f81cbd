"""Queries that fit and apply models on the stored prices of a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.models import (
    anomalies,
    clusters,
    ema,
    factor,
    next_signal,
    regression,
    similarity,
    volatility,
)
from candlewick.operators.queries import conform_bars, stored_bars
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.sources.snapshot import Snapshot

# Forecast models are trained on bars before this date and evaluated on bars on or after it.
HOLDOUT_START_DATE = date(2023, 7, 1)


def ema_crossover(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute the EMA crossover signal for each stored bar (20 and 50 bars by default)."""
    return ema.ema_crossover(stored_bars(spark, folder, "close"), lengths)


def next_return_regression(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Regress the next bar's return on the gap between the two moving averages, per symbol."""
    bars = stored_bars(spark, folder, "close", "adj_close")
    return regression.next_return_regression(bars, lengths)


def next_signal_classifier(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each holdout bar's predicted probability of a BUY next, and the actual outcome."""
    return next_signal.held_out_signal_forecast(
        stored_bars(spark, folder, "close"), cutoff
    )


def volatility_forecast(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return the forecast and actual next absolute log return for each holdout bar."""
    return volatility.held_out_move_forecast(
        stored_bars(spark, folder, "adj_close"), cutoff
    )


def symbol_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into five clusters by volatility and signal behavior."""
    bars = stored_bars(spark, folder, "close", "adj_close")
    return clusters.cluster_symbols(clusters.symbol_profiles(bars))


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's loading on the dominant common factor across all symbols."""
    return factor.market_factor(stored_bars(spark, folder, "adj_close"))


def approx_similar_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbol pairs with similar daily moves. Recall is approximate; similarities are exact."""
    return similarity.similar_symbols(stored_bars(spark, folder, "adj_close"))


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged row with an anomaly score against its symbol's history, and the reason."""
    prices = Snapshot(spark, folder).stored_prices()
    return anomalies.anomaly_scores(prices, conform_bars(spark, folder))
