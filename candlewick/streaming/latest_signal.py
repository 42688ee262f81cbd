"""Maintain a table of each symbol's latest signal from a stream of new, late and corrected bars.

The latest and previous signals depend only on a symbol's trailing bars, and a bar that leaves that
window can never re-enter it. Each row stores those bars, so the output table doubles as the
streaming state. Unlike a stateful operator keyed by symbol, this allows a hot symbol's bar versions
to be partially aggregated before the shuffle.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    inline,
    lag,
    max_by,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from candlewick.frames import keep_greatest
from candlewick.operators.bars import date_window, conform_bars, get_precedence_columns
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths, with_crossover
from candlewick.schemas import (
    BAR_KEY,
    BOOLEAN,
    DATE,
    DOUBLE,
    PRICES,
    STRING,
    build_schema,
)
from candlewick.scratch import checkpoint
from candlewick.sources.tables import KeyedTable, TableLayout, read_bucket_count
from candlewick.streaming.runner import process_available_batches

_VERSION_COLUMNS = get_precedence_columns("close")
_TAIL_BAR_SCHEMA = StructType([PRICES[name] for name in ("date", *_VERSION_COLUMNS)])

LATEST_SIGNAL_LAYOUT = TableLayout(
    build_schema(
        symbol=STRING,
        as_of=DATE,
        fast_ma=DOUBLE,
        slow_ma=DOUBLE,
        signal=STRING,
        crossed=BOOLEAN,
        tail=ArrayType(_TAIL_BAR_SCHEMA),
    ),
    key=("symbol",),
    buckets=16,
)


def track_latest_signals(
    batches: DataFrame,
    path: str,
    state: str,
    lengths: Lengths = DEFAULT_LENGTHS,
    buckets: int | None = None,
) -> DataFrame:
    """Update the latest-signal table at ``path`` from a stream of staged bars, and return it.

    ``crossed`` is the alert flag, true when the latest bar's signal differs from the previous
    bar's. Updating a symbol rewrites its whole bucket, so create the table with many ``buckets``
    if it will hold many symbols.
    """
    spark = batches.sparkSession
    buckets = buckets or read_bucket_count(spark, path) or LATEST_SIGNAL_LAYOUT.buckets
    table = KeyedTable(spark, path, replace(LATEST_SIGNAL_LAYOUT, buckets=buckets))
    table.create()

    def process_batch(batch: DataFrame, _: int) -> None:
        incoming_bars = checkpoint(_get_trailing_bars(batch, lengths))
        bucket_rows = table.read(
            buckets=incoming_bars.agg(collect_set(table.layout.bucket())).first()[0]
        )
        existing = bucket_rows.join(
            incoming_bars.select("symbol").distinct(), "symbol", "left_semi"
        )
        combined_bars = existing.select("symbol", inline("tail")).unionByName(
            incoming_bars
        )
        updated = _build_latest_signal_rows(
            _get_trailing_bars(combined_bars, lengths), lengths
        )
        table.upsert(updated.subtract(existing))

    process_available_batches(conform_bars(batches), state, process_batch)
    return table.read().drop("tail")


def _get_trailing_bars(versions: DataFrame, lengths: Lengths) -> DataFrame:
    recency_rank = row_number().over(Window.partitionBy("symbol").orderBy(desc("date")))
    bars = keep_greatest(
        versions.filter(col("date").isNotNull()), BAR_KEY, _VERSION_COLUMNS
    )
    ranked = bars.withColumn("depth", recency_rank)
    return ranked.filter(col("depth") <= lengths.longest + 1).drop("depth")


def _build_latest_signal_rows(trailing_bars: DataFrame, lengths: Lengths) -> DataFrame:
    signal = col("signal")
    crossed = signal != coalesce(lag(signal).over(date_window()), signal)
    latest = struct(col("date").alias("as_of"), "fast_ma", "slow_ma", signal, "crossed")
    tail = sort_array(collect_list(struct(*_TAIL_BAR_SCHEMA.names)))
    return (
        with_crossover(trailing_bars, lengths)
        .withColumn("crossed", crossed)
        .groupBy("symbol")
        .agg(max_by(latest, "date").alias("latest"), tail.alias("tail"))
        .select("symbol", "latest.*", "tail")
    )
