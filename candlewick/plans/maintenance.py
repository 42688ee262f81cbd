"""Jobs that keep the signal table consistent with the price table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    collect_list,
    expr,
    lit,
    reverse,
    size,
    sort_array,
    when,
    zeroifnull,
)

from candlewick.operators.bars import conform_bars, with_load_ts
from candlewick.operators.signal_updates import (
    compute_changed_signals,
    compute_label_corrections,
    compute_pending_signals,
)
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.scratch import checkpoint
from candlewick.sources.store import Store
from candlewick.sources.tables import KeyedTable


def reconcile_signals(
    store: Store, *, now: datetime, lengths: Lengths = DEFAULT_LENGTHS
) -> int:
    """Fill in missing signals, correct all labels, and return the number of rows written.

    This scans both tables in full regardless of the ledger, so it also repairs external changes.
    """
    store.create()
    prices = store.prices.read().withColumn("renew", lit(False))
    return store.signals.upsert(
        compute_pending_signals(prices, store.signals.read(), lengths, now)
    )


def update_signals(
    store: Store,
    prior_progress: DataFrame,
    loaded_bars: DataFrame,
    *,
    now: datetime,
    lengths: Lengths = DEFAULT_LENGTHS,
    also: DataFrame | None = None,
    label_by_bars: bool = False,
) -> int:
    """Sync signals for the symbols in ``loaded_bars`` and ``also``; return the number of rows written.

    ``prior_progress`` is the store's :meth:`~Store.progress` from before the bars were merged. Each
    symbol's signals are recomputed from its first loaded bar onward; older rows keep their values.
    For symbols already verified in the ledger, only recent bars are read, provided enough of them
    precede the loaded bars.
    """
    first_dates = loaded_bars.groupBy("symbol").agg(F.min("date").alias("first"))
    if also is not None:
        first_dates = first_dates.join(also.select("symbol"), "symbol", "full")
    lookback_count = array_size(F.filter("recent", lambda day: day < col("first")))
    has_enough_lookback = (lookback_count >= lengths.longest) | (
        col("complete") & (lookback_count > 0)
    )
    since = when(has_enough_lookback, array_min("recent"))
    is_full_history = since.isNull() | col("complete")
    scope = first_dates.join(prior_progress, "symbol", "left")
    scope = checkpoint(
        scope.select(
            "symbol", "first", since.alias("since"), is_full_history.alias("all")
        )
    )

    bars = store.prices.read_since(scope).withColumn(
        "renew", expr("(date >= first) IS TRUE")
    )
    signals = store.signals.read_since(scope)
    pending_signals = compute_pending_signals(
        bars, signals, lengths, now, label_by_bars
    )
    rows_written = store.signals.upsert(pending_signals, unique=True)

    symbol_dates = scope.unionByName(bars, allowMissingColumns=True).withColumn(
        "surplus", lit(0)
    )
    if label_by_bars:
        # A label may have skipped an orphaned signal row (one with no bar), which a repair would not do.
        updated_signals = store.signals.read_since(scope).filter("as_of >= first")
        symbol_dates = symbol_dates.withColumn("surplus", -col("renew").cast("int"))
        symbol_dates = symbol_dates.unionByName(
            updated_signals.withColumn("surplus", lit(1)), allowMissingColumns=True
        )
    store.ledger.vouch(
        _build_ledger_entries(symbol_dates, 2 * lengths.longest), prior_progress
    )
    return rows_written


def repair_labels(signals: KeyedTable) -> int:
    """Recompute each next-day label from the following row and return the number corrected."""
    signals.create()
    return signals.upsert(compute_label_corrections(signals.read()))


def refresh_signals(
    signals: KeyedTable,
    bars: DataFrame,
    batch: DataFrame,
    *,
    now: datetime,
    lengths: Lengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Upsert and return only the signal rows changed by merging ``batch`` into ``bars``."""
    changes = checkpoint(compute_changed_signals(bars, batch, lengths))
    signals.upsert(with_load_ts(changes, now))
    return changes


def merge_batch(
    store: Store, batch: DataFrame, *, now: datetime, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Merge raw staged bars into a store with up-to-date signals and return the changed signals.

    Changes are detected against the pre-merge prices, so signals are written first. If the job
    fails between the two writes, a rerun detects the same changes.
    """
    store.create()
    with store.prices.stage(conform_bars(batch)) as staged:
        existing_bars = store.histories(staged)
        changes = refresh_signals(
            store.signals, existing_bars, staged.rows, now=now, lengths=lengths
        )
        store.prices.merge(staged)
    return changes


def _build_ledger_entries(symbol_dates: DataFrame, max_recent_dates: int) -> DataFrame:
    """Build entries for symbols with no orphaned signals. Collects each symbol's dates into one row."""
    per_symbol = symbol_dates.groupBy("symbol", "all").agg(
        sort_array(collect_list("date"), asc=False).alias("dates"),
        zeroifnull(F.sum("surplus")).alias("surplus"),
    )
    recent_dates = reverse(F.slice("dates", 1, max_recent_dates)).alias("recent")
    is_complete = (col("all") & (size("dates") <= max_recent_dates)).alias("complete")
    return per_symbol.filter(col("surplus") == 0).select(
        "symbol", recent_dates, is_complete
    )
