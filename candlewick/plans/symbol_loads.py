"""Maintain per-symbol price and signal tables for tools that read one symbol at a time."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, when

from candlewick.operators.bars import deduplicate_bars, with_load_ts
from candlewick.operators.signals import (
    BUY,
    DEFAULT_LENGTHS,
    Lengths,
    ma_crossover,
    deduplicate_signals,
)
from candlewick.plans.export import (
    PRICE_DATASET_SPEC,
    SIGNAL_DATASET_SPEC,
    build_symbol_slugs,
)
from candlewick.schemas import BAR_KEY, SIGNAL_KEY
from candlewick.scratch import checkpoint
from candlewick.sources.symbol_tables import SymbolTables

_log = logging.getLogger(__name__)


def load_symbol_tables(
    location: str,
    watched_symbols: DataFrame,
    batch: DataFrame,
    initial_prices: DataFrame,
    initial_signals: DataFrame,
    *,
    now: datetime,
    lengths: Lengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Upsert a conformed batch into the per-symbol tables and recompute their signals.

    Missing tables are first created and seeded from ``initial_prices`` and ``initial_signals``.
    After that, only the tables for symbols in the batch are read and written. Symbols with
    colliding slugs are rejected. To recover from an interrupted load, run it again.

    Returns each symbol's ``action``, with statistics that are read lazily from all tables.
    """
    symbol = col("symbol")
    prices, signals = (
        SymbolTables(location, spec.partition(symbol), spec.schema)
        for spec in (PRICE_DATASET_SPEC, SIGNAL_DATASET_SPEC)
    )
    staged = checkpoint(deduplicate_bars(batch))
    batch_symbols = staged.select(symbol, lit("loaded").alias("action")).distinct()
    action = when(col("clash"), "refused").otherwise(
        coalesce("action", lit("untouched"))
    )
    slugs = build_symbol_slugs(
        watched_symbols, batch, initial_prices, initial_signals
    ).join(batch_symbols, "symbol", "left")
    catalog = checkpoint(slugs.select(symbol, "slug", action.alias("action")))
    accepted = catalog.filter("action != 'refused'")
    loaded = catalog.filter("action = 'loaded'")

    prices.write(checkpoint(prices.missing(accepted)), deduplicate_bars(initial_prices))
    signals.write(
        checkpoint(signals.missing(accepted)), deduplicate_signals(initial_signals)
    )

    def upsert(
        tables: SymbolTables, updates: DataFrame, key_cols: tuple[str, str]
    ) -> int:
        unchanged = tables.read(loaded).join(updates, list(key_cols), "anti")
        return tables.write(loaded, unchanged.unionByName(updates))

    symbol_count = upsert(prices, staged, BAR_KEY)
    upsert(
        signals,
        checkpoint(with_load_ts(ma_crossover(prices.read(loaded), lengths), now)),
        SIGNAL_KEY,
    )
    _log.info("Loaded the tables of %d symbols", symbol_count)
    return catalog.join(
        _summarize_symbol_tables(accepted, prices, signals), "symbol", "left"
    )


def _summarize_symbol_tables(
    symbols: DataFrame, prices: SymbolTables, signals: SymbolTables
) -> DataFrame:
    price_stats = (
        prices.read(symbols)
        .groupBy("symbol")
        .agg(
            count("*").alias("price_rows"),
            F.max("date").alias("last_date"),
            max_by("close", "date").alias("last_close"),
        )
    )
    signal_stats = (
        signals.read(symbols)
        .groupBy("symbol")
        .agg(
            count("*").alias("signal_rows"),
            count_if(col("signal") == BUY).alias("buy_rows"),
        )
    )
    count_cols = ["price_rows", "signal_rows", "buy_rows"]
    joined = symbols.join(price_stats, "symbol", "left").join(
        signal_stats, "symbol", "left"
    )
    return joined.fillna(0, count_cols).select(
        "symbol", *count_cols, "last_date", "last_close"
    )
