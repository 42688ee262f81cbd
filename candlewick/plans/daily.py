"""Daily job: incrementally load each symbol's new bars, then update its signals."""

import logging
from dataclasses import replace
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from candlewick.functions.dates import as_utc
from candlewick.operators.bars import with_load_ts
from candlewick.operators.coverage import build_fetch_windows, get_window_starts
from candlewick.operators.fetches import apply_feed_failover, get_scheduled_responses
from candlewick.operators.replay import replay_runs
from candlewick.operators.signal_updates import find_symbols_missing_signals
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths, ma_crossover
from candlewick.plans.maintenance import update_signals
from candlewick.plans.reports import Run, record_run
from candlewick.scratch import checkpoint
from candlewick.sources.decoding import Formats
from candlewick.sources.formats import FORMATS
from candlewick.sources.store import Store
from candlewick.sources.tables import KeyedTable

_log = logging.getLogger(__name__)


class History(StrEnum):
    """The price history used to compute moving averages for newly loaded bars.

    With ``BATCH``, averages reset on every load, so loading a single bar always produces SELL.
    """

    STORED = "stored"
    BATCH = "batch"


def run_daily(
    store: Store,
    symbols: DataFrame,
    payloads: DataFrame,
    routes: DataFrame,
    *,
    now: datetime,
    lengths: Lengths = DEFAULT_LENGTHS,
    history: History = History.STORED,
    repair: bool = True,
    formats: Formats = FORMATS,
) -> Run:
    """Load the bars after each symbol's last stored date, through the UTC date of ``now``.

    ``symbols`` must contain distinct upper-case symbols. Prices are written first and signals are
    derived from the stored data, so with ``History.STORED`` the next run recovers from a failure
    between the two writes. A symbol whose responses cannot be decoded gets no bars and does not
    block other symbols.

    With ``repair``, the run also fills in missing signals and corrects labels across the full
    history of every symbol not marked as verified in the store's ledger. The first run therefore
    scans both tables in full, while later runs read only recent periods. Without ``repair``, only
    symbols that receive bars, or whose latest bars have no signals, are processed.

    The summary has one row per symbol, with the ``prices`` and ``predictions`` counts submitted, or
    an ``error`` if it ``failed``. The summary and the causes of all failures are also written to
    the store.
    """
    history = History(history)
    store.create()
    prior_progress = store.progress()
    last_bars = prior_progress.withColumnRenamed("last_date", "date")
    windows = build_fetch_windows(symbols, last_bars, as_utc(now).date())
    fetches = apply_feed_failover(
        get_scheduled_responses(payloads, windows), routes, formats
    ).settled()

    with store.prices.stage(
        with_load_ts(fetches.newest_bars(), now), unique=True
    ) as staged:
        store.prices.merge(staged)
        if history is History.BATCH:
            signals = ma_crossover(staged.rows, lengths, label_lone_row=False)
            rows_written = store.signals.upsert(with_load_ts(signals, now))
        else:
            unverified_symbols = prior_progress.filter(isnull("recent")).withColumn(
                "since", expr("date(NULL)")
            )
            if not repair:
                unverified_symbols = find_symbols_missing_signals(
                    unverified_symbols, store.signals.read_since(unverified_symbols)
                )
            update_kwargs = {"now": now, "lengths": lengths, "also": unverified_symbols}
            rows_written = update_signals(
                store, prior_progress, staged.rows, **update_kwargs
            )
    _log.info(
        "Daily run wrote %d bars and %d signal rows", staged.submitted, rows_written
    )

    tasks = symbols.select(
        "symbol", lit("daily").alias("task"), lit(False).alias("bad_date")
    )
    run = record_run(
        store, "daily", tasks.join(windows, "symbol", "left"), "symbol", fetches, now
    )
    summary = run.summary.select(
        "symbol",
        "prices",
        col("prices").alias("predictions"),
        col("error").isNotNull().alias("failed"),
        "error",
    )
    return replace(run, summary=summary)


def replay_daily_runs(
    prices: KeyedTable, symbols: DataFrame, payloads: DataFrame, routes: DataFrame
) -> DataFrame:
    """Upsert and return the bars that one daily run per landed fetch would have loaded.

    Each bar's ``load_ts`` is set to the time of the fetch that loaded it.
    """
    prices.create()
    replayed_bars = checkpoint(
        replay_runs(payloads, get_window_starts(symbols, prices.read()), routes)
    )
    rows_written = prices.upsert(replayed_bars.withColumn("load_ts", col("fetched_at")))
    _log.info("Replay wrote %d bars", rows_written)
    return replayed_bars
