"""Queries that run one step of the load over a snapshot."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from candlewick import schemas
from candlewick.operators import (
    bars,
    coverage,
    fetches,
    point_in_time,
    revisions,
    signals,
    watchlists,
)
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.schemas import BAR_KEY, BAR_VALUES, SIGNAL_KEY
from candlewick.scratch import create_work_folder
from candlewick.sources.editions import publish
from candlewick.sources.snapshot import SNAPSHOT_TIMESTAMP, SNAPSHOT_DAY, Snapshot

_log = logging.getLogger(__name__)


def stored_bars(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return stored prices deduplicated by symbol and date, with the given value columns or all."""
    return bars.deduplicate_bars(Snapshot(spark, folder).stored_prices(), *columns)


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watched symbol, trimmed and uppercased, with its watchlist count."""
    return watchlists.symbol_universe(Snapshot(spark, folder).watchlists())


def invalid_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watchlists that get no signals because a length is non-numeric or out of range."""
    return watchlists.invalid_watchlists(Snapshot(spark, folder).watchlists())


def last_loaded_date(
    spark: SparkSession, folder: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the last stored date and its lag behind today for each watched or stored symbol."""
    prices = Snapshot(spark, folder).stored_prices()
    return coverage.compute_freshness(symbol_universe(spark, folder), prices, today)


def fetch_windows(
    spark: SparkSession,
    folder: str,
    today: date = SNAPSHOT_DAY,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the date range to fetch per watched symbol; ``start`` and ``end`` override it."""
    prices = Snapshot(spark, folder).stored_prices()
    return coverage.build_fetch_windows(
        symbol_universe(spark, folder), prices, today, start, end
    )


def page_ranges(
    spark: SparkSession, folder: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Split fetch windows into requests of at most 1000 days and publish them for a downloader."""
    pages = coverage.split_into_pages(fetch_windows(spark, folder, today))
    return publish(pages, create_work_folder(spark, "download-requests"))


def route_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enabled feeds for each watched symbol, numbered in failover order."""
    routes = Snapshot(spark, folder).feed_routes()
    return fetches.route_feeds(symbol_universe(spark, folder), routes)


def concat_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all six feeds into one bar schema, truncating each read at its first failed page."""
    return fetches.concat_pages(Snapshot(spark, folder).payloads())


def feed_failover(
    spark: SparkSession, folder: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return each daily fetch's bars from the top-ranked feed that has bars in the window."""
    fetched_bars = _resolve_daily_fetches(spark, folder, today).bars
    return fetched_bars.select(
        "symbol", "fetched_at", "feed", "attempt", "date", *BAR_VALUES
    )


def isolate_failures(
    spark: SparkSession, folder: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Dry-run the daily load and return the bar count or error for each symbol."""
    symbols = symbol_universe(spark, folder).select("symbol")
    return _resolve_daily_fetches(spark, folder, today).outcomes(symbols, "symbol")


def coerce_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct staged volume string with its row count and coerced integer value."""
    grouped = (
        Snapshot(spark, folder).staged_bars().groupBy(col("volume").alias("raw_volume"))
    )
    counts = grouped.agg(count("*").alias("staged_rows"))
    return bars.coerce_volume(counts.withColumn("volume", col("raw_volume")))


def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all staged rows to the price table schema, keeping ``batch_id``."""
    return bars.conform_bars(Snapshot(spark, folder).staged_bars(), "batch_id")


def clip_to_window(
    spark: SparkSession, folder: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the staged bars that fall within their symbol's fetch window."""
    return coverage.clip_to_window(
        conform_bars(spark, folder), fetch_windows(spark, folder, today)
    )


def merge_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Preview merging the staged bars: count inserted, updated and unchanged rows per symbol."""
    prices = Snapshot(spark, folder).stored_prices()
    return revisions.merge_change_counts(conform_bars(spark, folder), prices)


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the version history of all stored and staged bars, with validity intervals."""
    staged = conform_bars(spark, folder).drop("batch_id")
    history = revisions.bar_revisions(
        Snapshot(spark, folder).stored_prices().unionByName(staged)
    )
    return publish(history, create_work_folder(spark, "bar-revisions"))


def moving_average(
    spark: SparkSession, folder: str, length: int = DEFAULT_LENGTHS.fast
) -> DataFrame:
    """Return each stored close with the moving average of its symbol's last ``length`` closes."""
    return signals.moving_average(stored_bars(spark, folder, "close"), length)


def crossover_signal(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return only the BUY or SELL signal for each stored bar, computed without look-ahead."""
    closes = stored_bars(spark, folder, "close")
    return signals.with_crossover(closes, lengths).select(*BAR_KEY, "signal")


def ma_crossover(
    spark: SparkSession,
    folder: str,
    fast: int = DEFAULT_LENGTHS.fast,
    slow: int = DEFAULT_LENGTHS.slow,
) -> DataFrame:
    """Compute both moving averages, the signal and the next-day label for each stored bar."""
    return signals.ma_crossover(
        stored_bars(spark, folder, "close"), Lengths(fast, slow)
    )


def conform_signals(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Return the signals of all stored bars in the signal table schema, with one ``load_ts``."""
    return schemas.conform_to_schema(
        bars.with_load_ts(ma_crossover(spark, folder), now), schemas.SIGNALS
    )


def batch_crossover(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute signals independently for each staged batch, ignoring the stored history."""
    return signals.batch_crossover(conform_bars(spark, folder), lengths)


def next_day_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged bar's look-ahead label within its batch; null for a single-bar series."""
    labelled = batch_crossover(spark, folder)
    return labelled.select("batch_id", *SIGNAL_KEY, "signal", "next_day_signal")


def watchlist_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each watchlist's latest signals with its own lengths; report invalid lists."""
    report_path = create_work_folder(spark, "invalid-watchlists")
    invalid_count = publish(invalid_watchlists(spark, folder), report_path).count()
    if invalid_count:
        _log.warning(
            "%d watch lists have invalid lengths; they are listed in %s",
            invalid_count,
            report_path,
        )
    watchlists_df = Snapshot(spark, folder).watchlists()
    return watchlists.compute_watchlist_signals(
        watchlists_df, stored_bars(spark, folder, "close")
    )


def point_in_time_signals(
    spark: SparkSession, folder: str, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return the signals as of the end of each day on which a batch was loaded."""
    prices = Snapshot(spark, folder).stored_prices()
    return point_in_time.point_in_time_signals(
        prices, conform_bars(spark, folder), lengths
    )


def _resolve_daily_fetches(
    spark: SparkSession, folder: str, today: date
) -> fetches.FetchResults:
    snapshot = Snapshot(spark, folder)
    windows = fetch_windows(spark, folder, today)
    responses = fetches.get_scheduled_responses(snapshot.payloads(), windows)
    return fetches.apply_feed_failover(responses, snapshot.feed_routes())
