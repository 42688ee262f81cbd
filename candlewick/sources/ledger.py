"""Per-symbol state that lets a run avoid scanning each symbol's full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, isnull
from pyspark.sql.types import ArrayType

from candlewick import schemas
from candlewick.schemas import BOOLEAN, DATE, STRING, build_schema
from candlewick.scratch import checkpoint
from candlewick.sources.tables import KeyedTable, TableLayout

LEDGER_SCHEMA = build_schema(symbol=STRING, recent=ArrayType(DATE), complete=BOOLEAN)


class Ledger:
    """A state table that is either empty or has one row for every stored symbol.

    A symbol is *consistent* if each of its bars has a signal and each label is correct. Its entry
    then holds its ``recent`` bar dates in order, and whether these are its ``complete`` history.
    Any write to a symbol first invalidates its entry, so an interrupted job leaves no stale state.
    The ledger can be deleted at any time; the next run then revalidates all symbols once.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self._table = KeyedTable(
            spark, path, TableLayout(LEDGER_SCHEMA, ("symbol",), buckets=buckets)
        )

    def doubt(self, df: DataFrame) -> None:
        """Invalidate the entries for the symbols in ``df``, existing or new, before a write."""
        if self._table.has_rows():
            self._table.upsert(self._unsound(df.select("symbol")))

    def entries(self, prices: KeyedTable, signals: KeyedTable) -> DataFrame:
        """Return a checkpointed copy of all entries with each symbol's ``last_date``.

        Only symbols without a valid entry are looked up in the price and signal tables.
        """
        if self._table.has_rows():
            stored_entries = self._table.read()
            start_dates = stored_entries.filter(isnull("recent")).selectExpr(
                "symbol", "date(NULL) AS since"
            )
            bars = prices.read_since(start_dates)
            signal_rows = signals.read_since(start_dates)
        else:
            stored_entries = schemas.empty_dataframe(prices.spark, LEDGER_SCHEMA)
            bars, signal_rows = prices.read(), signals.read()
        dates = bars.select("symbol", "date").unionByName(
            signal_rows.select("symbol"), True
        )
        invalid_entries = self._unsound(
            dates.groupBy("symbol").agg(F.max("date").alias("last_date"))
        )
        valid_entries = stored_entries.dropna().withColumn(
            "last_date", array_max("recent")
        )
        return checkpoint(valid_entries.unionByName(invalid_entries))

    def vouch(self, updates: DataFrame, previous_entries: DataFrame) -> None:
        """Upsert entries for consistent symbols, seeding an empty ledger from ``previous_entries``."""
        if not self._table.has_rows():
            updates = updates.unionByName(
                self._unsound(previous_entries.select("symbol"))
            )
        self._table.upsert(updates)

    def _unsound(self, symbols: DataFrame) -> DataFrame:
        return symbols.unionByName(
            schemas.empty_dataframe(symbols.sparkSession, LEDGER_SCHEMA), True
        )
