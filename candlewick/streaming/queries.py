"""Queries that run a streaming job over a snapshot's files and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.coverage import clip_to_window
from candlewick.operators.watchlists import symbol_universe
from candlewick.scratch import create_work_folder
from candlewick.sources.snapshot import SNAPSHOT_TIMESTAMP, Snapshot
from candlewick.sources.store import Store, create_scratch_price_table
from candlewick.streaming import latest_signal, loads, monitors


def stream_load(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Ingest response files incrementally and return each loaded bar with its signal."""
    snapshot = Snapshot(spark, folder)
    state_dir = create_work_folder(spark, "stream")
    store = Store.copy_of(snapshot)
    symbols = symbol_universe(snapshot.watchlists())
    windows = loads.load_responses(
        store,
        symbols,
        snapshot.payload_stream(),
        snapshot.feed_routes(),
        state_dir,
        now=now,
    )
    return clip_to_window(store.bars_with_signals(), windows).drop("load_ts")


def stream_upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed staged bars, keeping the latest load per key, and return the price table."""
    snapshot = Snapshot(spark, folder)
    prices = create_scratch_price_table(snapshot)
    loads.upsert_batches(
        prices, snapshot.stream("staged_bars"), create_work_folder(spark, "stream")
    )
    return prices.read()


def stream_latest_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest signal and crossover alert from the stream of staged bars."""
    staged_bars = Snapshot(spark, folder).stream("staged_bars")
    return latest_signal.track_latest_signals(
        staged_bars, *_create_table_and_state_paths(spark)
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count usable, throttled and timed-out responses per feed over sliding six-hour windows."""
    payloads = Snapshot(spark, folder).payload_stream()
    return monitors.track_feed_health(payloads, *_create_table_and_state_paths(spark))


def stream_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Group failed responses into outages per symbol and feed."""
    payloads = Snapshot(spark, folder).payload_stream()
    return monitors.track_outages(payloads, *_create_table_and_state_paths(spark))


def stream_backfill_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each backfill request with its responses within an hour and first-response latency."""
    snapshot = Snapshot(spark, folder)
    requests = snapshot.stream("backfill_requests")
    payloads = snapshot.payload_stream()
    return monitors.track_backfill_latency(
        requests, payloads, *_create_table_and_state_paths(spark)
    )


def _create_table_and_state_paths(spark: SparkSession) -> tuple[str, str]:
    work_dir = create_work_folder(spark, "stream")
    return f"{work_dir}/table", f"{work_dir}/state"
