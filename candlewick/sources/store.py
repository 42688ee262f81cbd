"""Storage for all symbols in one price table and one signal table."""

from concurrent.futures import ThreadPoolExecutor
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.files import Location
from candlewick.frames import broadcast_if_small, estimate_num_partitions
from candlewick.schemas import BAR_KEY, PRICES, SIGNAL_KEY, SIGNALS
from candlewick.scratch import create_work_folder
from candlewick.sources.ledger import Ledger
from candlewick.sources.snapshot import Snapshot
from candlewick.sources.tables import (
    KeyedTable,
    TableLayout,
    StagedBatch,
    read_bucket_count,
)

PERIOD_EXPRESSIONS = {
    "year": "year({day})",
    "month": "year({day}) * 100 + month({day})",
}
DEFAULT_BUCKETS = 8

# Target bytes of stored prices per bucket when sizing a scratch store.
_BYTES_PER_BUCKET = 1 << 30


class Store:
    """The ``prices`` and ``signals`` tables at one location, partitioned by time and symbol bucket.

    A merge rewrites every (``period``, bucket) partition it affects, so a large store should use
    "month" and many ``buckets``. An existing store keeps its partitioning; a new one defaults to
    "year". Table names match those of a snapshot, so every report can run directly against the
    store location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        period: str | None = None,
        buckets: int | None = None,
    ) -> None:
        prices_path = f"{location}/stored_prices.parquet"
        signals_path = f"{location}/stored_signals.parquet"
        partition_columns = {
            name.partition("=")[0] for name in Location(spark, prices_path).children()
        }
        period = period or ("month" if "month" in partition_columns else "year")
        if period not in PERIOD_EXPRESSIONS:
            raise ValueError(
                f"A store is partitioned by year or by month, not by {period!r}"
            )
        if buckets is None:
            buckets = read_bucket_count(spark, prices_path) or DEFAULT_BUCKETS
        self.spark, self.location = spark, location
        self.ledger = Ledger(spark, f"{location}/ledger", buckets)

        def build_table(
            path: str, schema: StructType, key: tuple[str, str]
        ) -> KeyedTable:
            layout = TableLayout(
                schema,
                key,
                period,
                PERIOD_EXPRESSIONS[period].format(day=key[1]),
                buckets,
            )
            return KeyedTable(spark, path, layout, self.ledger.doubt)

        self.prices = build_table(prices_path, PRICES, BAR_KEY)
        self.signals = build_table(signals_path, SIGNALS, SIGNAL_KEY)

    @classmethod
    def scratch(cls, snapshot: Snapshot) -> Self:
        """Return a store with no tables in the shared scratch directory, sized for a snapshot."""
        spark = snapshot.spark
        buckets = snapshot.size("stored_prices") // _BYTES_PER_BUCKET + 1
        return cls(spark, create_work_folder(spark, "store"), buckets=buckets)

    @classmethod
    def copy_of(cls, snapshot: Snapshot) -> Self:
        """Create a scratch store seeded with a snapshot's stored prices and signals."""
        store = cls.scratch(snapshot)
        store.adopt(snapshot.stored_prices(), snapshot.stored_signals())
        return store

    def create(self) -> None:
        """Create the price and signal tables if they do not exist."""
        self.prices.create()
        self.signals.create()

    def adopt(self, prices: DataFrame, signals: DataFrame) -> None:
        """Seed the store from external tables, dropping duplicates and rows with a null date.

        Only empty tables are loaded, so existing rows are never overwritten. The two tables are
        independent and are written concurrently.
        """
        seeds = ((self.prices, prices), (self.signals, signals))
        pending_loads = [(table, df) for table, df in seeds if not table.has_rows()]
        if not pending_loads:
            raise ValueError("The store already has rows in both of its tables")
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(table.rewrite), df)
                for table, df in pending_loads
            ]
        for future in futures:
            future.result()

    def progress(self) -> DataFrame:
        """Return each stored symbol's ``last_date`` and ledger entry as of this call."""
        return self.ledger.entries(self.prices, self.signals)

    def histories(self, batch: StagedBatch) -> DataFrame:
        """Read all stored bars for a batch's symbols, scanning only their buckets."""
        return _read_for_batch_symbols(self.prices, batch)

    def signal_histories(self, batch: StagedBatch) -> DataFrame:
        """Read all stored signals for a batch's symbols, scanning only their buckets."""
        return _read_for_batch_symbols(self.signals, batch)

    def bars_with_signals(self) -> DataFrame:
        """Left-join stored bars to their signals, keeping the bar's ``load_ts``."""
        bars = self.prices.read()
        join_keys = list(BAR_KEY)
        signals = self.signals.read().drop("load_ts").withColumnRenamed("as_of", "date")
        num_partitions = estimate_num_partitions(bars, signals)
        return bars.repartition(num_partitions, *join_keys).join(
            signals.repartition(num_partitions, *join_keys), join_keys, "left"
        )


def create_scratch_price_table(snapshot: Snapshot) -> KeyedTable:
    """Create a scratch price table seeded with a snapshot's stored prices."""
    prices = Store.scratch(snapshot).prices
    prices.rewrite(snapshot.stored_prices())
    return prices


def _read_for_batch_symbols(table: KeyedTable, batch: StagedBatch) -> DataFrame:
    symbols = broadcast_if_small(batch.rows.select("symbol").distinct())
    return table.read(buckets=batch.buckets).join(symbols, "symbol", "semi")
