"""Audit queries over a snapshot's stored tables and feed responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewick.audits import aliases, drift, feeds, histories
from candlewick.operators.queries import fetch_windows, stored_bars
from candlewick.operators.signals import deduplicate_signals
from candlewick.sources.snapshot import SNAPSHOT_DAY, Snapshot


def bar_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that fail each data quality check, per symbol."""
    return histories.quality_audit(Snapshot(spark, folder).stored_prices())


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return backfill ranges for gaps in stored histories, which daily runs never fill."""
    return histories.history_gaps(stored_bars(spark, folder, "load_ts"))


def unfinished_bar_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return backfill ranges for bars loaded before day end, which daily runs never refresh."""
    return histories.unfinished_bar_ranges(stored_bars(spark, folder, "load_ts"))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return isolated outlier closes that would distort the moving averages."""
    return histories.price_spikes(stored_bars(spark, folder, "close"))


def suggested_backfills(spark: SparkSession, folder: str) -> DataFrame:
    """Return merged backfill ranges per symbol that cover all gaps, unfinished bars and spikes."""
    return histories.suggested_backfills(stored_bars(spark, folder, "close", "load_ts"))


def split_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect splits and other large adjustments from changes in ``adj_close / close``."""
    return histories.split_events(stored_bars(spark, folder, "close", "adj_close"))


def alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols that refer to the same instrument through spelling variants or renames."""
    return aliases.alias_groups(stored_bars(spark, folder))


def continuous_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each alias group's histories into one series, with moving averages and signals."""
    return aliases.continuous_histories(stored_bars(spark, folder))


def signal_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per symbol, the stored signals that match a recomputation with the same lengths."""
    signals = deduplicate_signals(Snapshot(spark, folder).stored_signals())
    return drift.signal_drift(signals, stored_bars(spark, folder, "close"))


def late_bar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arriving and corrected bars from the feeds that the daily run ignores."""
    return feeds.late_bars(
        Snapshot(spark, folder).payloads(), stored_bars(spark, folder, "close")
    )


def feed_scorecard(
    spark: SparkSession, folder: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report, per day, how often each feed responded, returned bars and was used for a fetch."""
    snapshot = Snapshot(spark, folder)
    windows = fetch_windows(spark, folder, today)
    return feeds.feed_scorecard(snapshot.payloads(), windows, snapshot.feed_routes())


def feed_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much a failover would change the closes, per symbol and pair of feeds."""
    return feeds.feed_disagreement(Snapshot(spark, folder).payloads())


def approx_staged_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare staged row counts to approximate distinct symbols and bars to find redundant loads."""
    return feeds.staged_coverage(Snapshot(spark, folder).staged_bars())
