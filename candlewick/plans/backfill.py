"""Backfills: reload requested date ranges, overwriting any stored data."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from candlewick.operators.bars import with_load_ts
from candlewick.operators.coverage import build_request_windows
from candlewick.operators.fetches import apply_feed_failover, get_backfill_responses
from candlewick.operators.signal_updates import find_mismatched_signals
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.plans.reports import INVALID_DATE_MESSAGE, Run, record_run
from candlewick.sources.decoding import Formats
from candlewick.sources.formats import FORMATS
from candlewick.sources.store import Store

_log = logging.getLogger(__name__)


def run_backfill(
    store: Store,
    requests: DataFrame,
    payloads: DataFrame,
    routes: DataFrame,
    *,
    now: datetime,
    lengths: Lengths = DEFAULT_LENGTHS,
    formats: Formats = FORMATS,
) -> Run:
    """Overwrite the requested bars and recompute all signals for the symbols that received bars.

    A request has a symbol, which need not be watched or stored, a start date and an optional end
    date. Where requests overlap, the latest fetch takes precedence. The job is idempotent, so an
    interrupted backfill can be completed by rerunning it.

    Only the affected symbols' buckets are read, and only changed signal rows are written. The
    summary has one reply per request; an invalid request does not affect the others. The summary
    and the causes of all failures are also written to the store.
    """
    windows = build_request_windows(requests)
    fetches = apply_feed_failover(
        get_backfill_responses(payloads, windows), routes, formats
    ).settled()
    store.create()
    with store.prices.stage(
        with_load_ts(fetches.newest_bars(), now), unique=True
    ) as staged:
        store.prices.merge(staged)
        bars = store.histories(staged)
        stored_signals = store.signal_histories(staged)
        mismatched_signals = find_mismatched_signals(bars, stored_signals, lengths)
        rows_written = store.signals.upsert(
            with_load_ts(mismatched_signals, now), unique=True
        )
    _log.info(
        "Backfill wrote %d bars and %d signal rows", staged.submitted, rows_written
    )

    task_columns = {
        "task": col("request_id").cast("string"),
        "bad_date": isnull("start_date"),
    }
    run = record_run(
        store, "backfill", windows.withColumns(task_columns), "request_id", fetches, now
    )
    return replace(run, summary=_build_replies(run.summary))


def preview_backfill(
    requests: DataFrame,
    payloads: DataFrame,
    routes: DataFrame,
    formats: Formats = FORMATS,
) -> DataFrame:
    """Dry-run :func:`run_backfill` and return its replies, which do not depend on the store."""
    windows = build_request_windows(requests)
    fetches = apply_feed_failover(
        get_backfill_responses(payloads, windows), routes, formats
    )
    return _build_replies(fetches.outcomes(windows, "request_id"))


def _build_replies(outcomes: DataFrame) -> DataFrame:
    error_message = when(col("start_date").isNull(), INVALID_DATE_MESSAGE).otherwise(
        col("error")
    )
    bar_count = when(error_message.isNull(), col("prices"))
    return outcomes.select(
        *("request_id", "symbol", "start_date", "end_date"),
        when(error_message.isNull(), "completed").otherwise("error").alias("status"),
        bar_count.alias("prices"),
        bar_count.alias("predictions"),
        error_message.alias("message"),
    )
