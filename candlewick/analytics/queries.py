"""Dashboard and backtest queries over the stored prices of a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.analytics import (
    backtests,
    indicators,
    market,
    portfolios,
    prices,
    regimes,
)
from candlewick.operators.queries import stored_bars, symbol_universe
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.operators.watchlists import members
from candlewick.sources.snapshot import SNAPSHOT_DAY, Snapshot

_CLOSE_COLUMNS = ("close", "adj_close")


def latest_signal_board(
    spark: SparkSession,
    folder: str,
    today: date = SNAPSHOT_DAY,
    lengths: Lengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Return each watchlist symbol's latest signal, its regime start date and its age in days."""
    bars = stored_bars(spark, folder, "close")
    return regimes.latest_signal_board(
        symbol_universe(spark, folder), bars, today, lengths
    )


def crossover_events(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return the bars where the signal changes, with forward growth over 5 and 20 bars."""
    return regimes.crossover_events(
        stored_bars(spark, folder, *_CLOSE_COLUMNS), lengths
    )


def signal_regimes(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return each contiguous BUY or SELL period with its entry and exit prices."""
    return regimes.signal_regimes(stored_bars(spark, folder, *_CLOSE_COLUMNS), lengths)


def prediction_accuracy(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Measure how often the signal predicts the next bar's direction, per symbol and year."""
    return regimes.prediction_accuracy(
        stored_bars(spark, folder, *_CLOSE_COLUMNS), lengths
    )


def adjusted_signal_conflicts(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return the signals that differ when computed from split- and dividend-adjusted closes."""
    return regimes.adjusted_signal_conflicts(
        stored_bars(spark, folder, *_CLOSE_COLUMNS), lengths
    )


def crossover_backtest(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compare the crossover strategy with buy-and-hold for each symbol."""
    return backtests.crossover_backtest(
        stored_bars(spark, folder, *_CLOSE_COLUMNS), lengths
    )


def window_length_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest 13 pairs of window lengths on every symbol."""
    return backtests.window_length_sweep(stored_bars(spark, folder, *_CLOSE_COLUMNS))


def walk_forward_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Select each symbol's window lengths on prior years and test them against the default."""
    return backtests.walk_forward_lengths(stored_bars(spark, folder, *_CLOSE_COLUMNS))


def market_breadth(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute BUY signal counts and the advance-decline line for each date."""
    return market.market_breadth(stored_bars(spark, folder, *_CLOSE_COLUMNS), lengths)


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and losers for each date."""
    return market.top_movers(stored_bars(spark, folder, "adj_close"))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of all daily returns for each month."""
    return market.return_quantiles(stored_bars(spark, folder, "adj_close"))


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample to weekly, monthly and yearly OHLCV bars for charts."""
    return prices.period_bars(stored_bars(spark, folder))


def returns_and_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily returns and 20-bar rolling volatility."""
    return prices.returns_and_volatility(stored_bars(spark, folder, "adj_close"))


def technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RSI, ATR and Bollinger Bands for each valid bar."""
    return indicators.technical_indicators(
        stored_bars(spark, folder, "high", "low", "close")
    )


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return prices.max_drawdown(stored_bars(spark, folder, "adj_close"))


def yearly_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 52-week high and low for each close, and flag new highs and lows."""
    return prices.yearly_range(stored_bars(spark, folder, "close"))


def calendar_aligned_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Align five-day and seven-day markets to one daily calendar by forward-filling closes."""
    return prices.calendar_aligned_closes(stored_bars(spark, folder, "close"))


def watchlist_performance(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute each watchlist's equal-weight monthly growth, with and without signals."""
    members_df = members(Snapshot(spark, folder).watchlists())
    return portfolios.watchlist_performance(
        members_df, stored_bars(spark, folder, *_CLOSE_COLUMNS), lengths
    )


def watchlist_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a watchlist."""
    members_df = members(Snapshot(spark, folder).watchlists())
    return portfolios.watchlist_correlations(
        members_df, stored_bars(spark, folder, "adj_close")
    )
