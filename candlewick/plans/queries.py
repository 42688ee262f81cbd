"""Queries that run an end-to-end job on a snapshot and return its output.

Snapshots are read-only. Each query creates its own store in the shared scratch folder.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, year

from candlewick.operators import signals
from candlewick.operators.bars import (
    conform_bars,
    with_bar_number,
    deduplicate_bars,
    with_load_ts,
)
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.operators.watchlists import symbol_universe
from candlewick.plans import daily, export, maintenance, symbol_loads
from candlewick.plans.backfill import preview_backfill, run_backfill
from candlewick.plans.daily import History
from candlewick.plans.reports import Run
from candlewick.schemas import BAR_KEY, BAR_VALUES, SIGNAL_KEY, SIGNAL_VALUES
from candlewick.scratch import checkpoint, create_work_folder
from candlewick.sources.snapshot import SNAPSHOT_TIMESTAMP, Snapshot
from candlewick.sources.store import Store, create_scratch_price_table
from candlewick.sources.tables import KeyedTable

_log = logging.getLogger(__name__)


def incremental_load(
    spark: SparkSession,
    folder: str,
    now: datetime = SNAPSHOT_TIMESTAMP,
    lengths: Lengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Run the daily load and return all stored bars with signals; ``loaded`` flags new bars."""
    snapshot = Snapshot(spark, folder)
    store = Store.copy_of(snapshot)
    loaded_keys = _run_daily(snapshot, store, now, lengths).loaded
    return _get_flagged_bars(store, "loaded", loaded_keys)


def run_summary(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Run the daily load and return the row counts or error for each watchlist symbol."""
    snapshot = Snapshot(spark, folder)
    return _run_daily(snapshot, Store.copy_of(snapshot), now).summary


def first_load(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Run the daily load on a store with no tables yet and return all bars with their signals."""
    snapshot = Snapshot(spark, folder)
    store = Store.scratch(snapshot)
    _run_daily(snapshot, store, now)
    return store.bars_with_signals().drop("load_ts")


def incremental_load_batch_history(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Run the daily load with moving averages over new bars only and return the signal table."""
    snapshot = Snapshot(spark, folder)
    store = Store.copy_of(snapshot)
    loaded_keys = _run_daily(snapshot, store, now, history=History.BATCH).loaded
    return _with_match_flag(
        store.signals.read().drop("load_ts"), "loaded", loaded_keys.toDF(*SIGNAL_KEY)
    )


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the bars that one daily run per landed fetch would have loaded."""
    snapshot = Snapshot(spark, folder)
    prices = create_scratch_price_table(snapshot)
    symbols = symbol_universe(snapshot.watchlists())
    return daily.replay_daily_runs(
        prices, symbols, snapshot.payloads(), snapshot.feed_routes()
    )


def backfill(
    spark: SparkSession,
    folder: str,
    now: datetime = SNAPSHOT_TIMESTAMP,
    lengths: Lengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Process all backfill requests and return the full history of each reloaded symbol."""
    snapshot = Snapshot(spark, folder)
    store = Store.copy_of(snapshot)
    reloaded_keys = _run_backfill(snapshot, store, now, lengths).loaded
    return _get_flagged_bars(store, "reloaded", reloaded_keys).join(
        reloaded_keys, "symbol", "left_semi"
    )


def load_failure_log(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Run the daily load and all backfills, and return each failed task with its cause."""
    snapshot = Snapshot(spark, folder)
    store = Store.copy_of(snapshot)
    daily_run = _run_daily(snapshot, store, now)
    backfill_run = _run_backfill(snapshot, store, now)
    return daily_run.failures.union(backfill_run.failures).drop("load_ts")


def backfill_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each backfill request: the rows it would load, or an error."""
    snapshot = Snapshot(spark, folder)
    requests = snapshot.backfill_requests()
    routes = snapshot.feed_routes()
    return preview_backfill(requests, snapshot.payloads(), routes)


def resume_stopped_run(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Add signals missed by interrupted runs, recompute labels and return the signal table."""
    store = Store.copy_of(Snapshot(spark, folder))
    bar_keys = store.prices.read().select(*BAR_KEY).toDF(*SIGNAL_KEY)
    missing_keys = checkpoint(
        bar_keys.join(store.signals.read(), list(SIGNAL_KEY), "anti")
    )
    maintenance.reconcile_signals(store, now=now)
    return _with_match_flag(store.signals.read().drop("load_ts"), "added", missing_keys)


def create_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the price table, load the stored prices and return per-year statistics."""
    snapshot = Snapshot(spark, folder)
    return _create_and_summarize_table(
        Store.scratch(snapshot).prices, snapshot.stored_prices()
    )


def create_signal_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the signal table, load the stored signals and return per-year statistics."""
    snapshot = Snapshot(spark, folder)
    return _create_and_summarize_table(
        Store.scratch(snapshot).signals, snapshot.stored_signals()
    )


def order_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stored prices by symbol and date, and return them with bar numbers."""
    return with_bar_number(create_scratch_price_table(Snapshot(spark, folder)).read())


def stage_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare all staged bars for a merge and return the rows it would apply."""
    snapshot = Snapshot(spark, folder)
    with Store.scratch(snapshot).prices.stage(
        conform_bars(snapshot.staged_bars())
    ) as staged:
        return checkpoint(staged.rows)


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all staged bars into the stored prices and return the price table."""
    snapshot = Snapshot(spark, folder)
    prices = create_scratch_price_table(snapshot)
    submitted_count = prices.upsert(conform_bars(snapshot.staged_bars()))
    _log.info("Submitted %d price rows", submitted_count)
    return prices.read()


def upsert_signals(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Upsert the signals of all staged batches into the stored signals and return the table."""
    snapshot = Snapshot(spark, folder)
    table = Store.scratch(snapshot).signals
    table.rewrite(snapshot.stored_signals())
    batch_signals = signals.batch_crossover(
        conform_bars(snapshot.staged_bars(), "batch_id")
    )
    submitted_count = table.upsert(
        with_load_ts(signals.get_latest_batch_signals(batch_signals), now)
    )
    _log.info("Submitted %d signal rows", submitted_count)
    return table.read().drop("load_ts")


def repair_next_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each stored label from the next row and return the signal table."""
    snapshot = Snapshot(spark, folder)
    table = Store.scratch(snapshot).signals
    table.rewrite(snapshot.stored_signals())
    maintenance.repair_labels(table)
    return table.read()


def refresh_changed_signals(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Apply the staged bars to an up-to-date signal table and return the changed rows."""
    snapshot = Snapshot(spark, folder)
    table = Store.scratch(snapshot).signals
    bars = checkpoint(deduplicate_bars(snapshot.stored_prices(), "close"))
    table.rewrite(with_load_ts(signals.ma_crossover(bars), now))
    batch = deduplicate_bars(conform_bars(snapshot.staged_bars()), "close")
    return maintenance.refresh_signals(table, bars, batch, now=now)


def export_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Export a price and a signal dataset per stored symbol and return their names and sizes."""
    snapshot = Snapshot(spark, folder)
    path = create_work_folder(spark, "export")
    return export.export_by_symbol(
        snapshot.stored_prices(), snapshot.stored_signals(), path
    )


def load_symbol_tables(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIMESTAMP
) -> DataFrame:
    """Upsert the staged bars into per-symbol tables and return a summary for each symbol."""
    snapshot = Snapshot(spark, folder)
    return symbol_loads.load_symbol_tables(
        create_work_folder(spark, "symbol-tables"),
        symbol_universe(snapshot.watchlists()),
        conform_bars(snapshot.staged_bars()),
        snapshot.stored_prices(),
        snapshot.stored_signals(),
        now=now,
    )


def _run_daily(
    snapshot: Snapshot,
    store: Store,
    now: datetime,
    lengths: Lengths = DEFAULT_LENGTHS,
    history: History = History.STORED,
) -> Run:
    symbols = symbol_universe(snapshot.watchlists())
    routes = snapshot.feed_routes()
    return daily.run_daily(
        store,
        symbols,
        snapshot.payloads(),
        routes,
        now=now,
        lengths=lengths,
        history=history,
    )


def _run_backfill(
    snapshot: Snapshot, store: Store, now: datetime, lengths: Lengths = DEFAULT_LENGTHS
) -> Run:
    requests = snapshot.backfill_requests()
    routes = snapshot.feed_routes()
    return run_backfill(
        store, requests, snapshot.payloads(), routes, now=now, lengths=lengths
    )


def _with_match_flag(df: DataFrame, flag_col: str, keys: DataFrame) -> DataFrame:
    joined = df.join(keys.withColumn(flag_col, lit(True)), keys.columns, "left")
    return joined.fillna(False, flag_col)


def _get_flagged_bars(store: Store, flag_col: str, keys: DataFrame) -> DataFrame:
    flagged = _with_match_flag(store.bars_with_signals(), flag_col, keys)
    return flagged.select(*BAR_KEY, *BAR_VALUES, flag_col, *SIGNAL_VALUES)


def _create_and_summarize_table(table: KeyedTable, df: DataFrame) -> DataFrame:
    table.create()
    table.rewrite(df)
    date_col = table.layout.key[-1]
    return (
        table.read()
        .groupBy(year(date_col).alias("year"))
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("symbol").alias("symbols"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
    )
