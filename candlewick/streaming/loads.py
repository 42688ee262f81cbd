"""Incrementally load streams of feed responses and staged bars into the stored tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from candlewick.frames import prepare_lookup, skew_join
from candlewick.functions.dates import as_utc
from candlewick.operators.bars import conform_bars
from candlewick.operators.coverage import build_fetch_windows, get_window_starts
from candlewick.operators.fetches import (
    decode_candidates,
    get_scheduled_responses,
    select_best_read_bars,
    with_priority,
)
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.plans.maintenance import update_signals
from candlewick.sources.decoding import Formats
from candlewick.sources.editions import (
    append_to_current,
    publish,
    publish_if_absent,
    read_current,
)
from candlewick.sources.formats import FORMATS
from candlewick.sources.payloads import FETCH_KEY, with_upper_symbol
from candlewick.sources.store import Store
from candlewick.sources.tables import KeyedTable
from candlewick.streaming.runner import process_available_batches


def load_responses(
    store: Store,
    symbols: DataFrame,
    payloads: DataFrame,
    routes: DataFrame,
    state: str,
    *,
    now: datetime,
    lengths: Lengths = DEFAULT_LENGTHS,
    formats: Formats = FORMATS,
) -> DataFrame:
    """Load a stream of responses into the store and return the fetch windows used.

    Files can arrive out of order, so the last stored date cannot serve as a high-water mark. Each
    window instead starts after the last date stored before the stream's first run and extends
    through the UTC date of ``now``. A bar's ``load_ts`` is its fetch time, so the latest fetch
    takes precedence regardless of arrival order.

    Each file is read only once. Fetches with bars after the window's end, or for symbols not yet on
    a watchlist, are therefore saved under ``state`` and reprocessed by the first run whose window
    includes one of those bars.
    """
    store.create()
    last_stored_dates = (
        store.prices.read().groupBy("symbol").agg(F.max("date").alias("date"))
    )
    baseline = publish_if_absent(last_stored_dates, f"{state}/baseline")
    deferred_path = f"{state}/waiting"
    windows = prepare_lookup(build_fetch_windows(symbols, baseline, as_utc(now).date()))
    is_in_window = expr("(date <= end_date) IS TRUE")

    def load_candidates(candidates: DataFrame) -> DataFrame:
        """Upsert the bars within the windows and return the fetches that must be deferred."""
        joined = candidates.join(windows, "symbol", "left")
        bars = select_best_read_bars(joined.filter(col("failed") | is_in_window))
        with store.prices.stage(
            bars.withColumn("load_ts", col("fetched_at"))
        ) as staged:
            if staged.partitions:
                previous_progress = store.progress()
                store.prices.merge(staged, batch_wins=False)
                signal_options = {"now": now, "lengths": lengths, "label_by_bars": True}
                update_signals(store, previous_progress, staged.rows, **signal_options)
        deferred_by_fetch = joined.filter(~col("failed") & ~is_in_window).groupBy(
            *FETCH_KEY
        )
        return skew_join(
            candidates, deferred_by_fetch.agg(F.min("date").alias("due_on")), FETCH_KEY
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        window_starts = get_window_starts(
            with_upper_symbol(batch).select("symbol").distinct(), baseline
        )
        responses = get_scheduled_responses(
            batch, window_starts.withColumn("end_date", lit(date.max))
        )
        candidates = decode_candidates(with_priority(responses, routes), formats)
        append_to_current(load_candidates(candidates), deferred_path)

    if (deferred := read_current(store.spark, deferred_path)) is not None:
        is_due = (deferred.symbol == windows.symbol) & (
            deferred.due_on <= windows.end_date
        )
        due = deferred.join(windows, is_due, "semi")
        if not due.isEmpty():
            not_due = deferred.join(windows, is_due, "anti")
            publish(
                not_due.unionByName(load_candidates(due.drop("due_on"))), deferred_path
            )
    process_available_batches(payloads, state, process_batch)
    return windows


def upsert_batches(prices: KeyedTable, batches: DataFrame, state: str) -> None:
    """Upsert a stream of staged bars into the price table. Late data never replaces a newer bar."""
    prices.create()
    process_available_batches(
        conform_bars(batches),
        state,
        lambda bars, _: prices.upsert(bars, batch_wins=False),
    )
