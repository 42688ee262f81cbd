"""Readers for a snapshot, a directory that stores each input table as ``<name>.parquet``."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from candlewick import schemas
from candlewick.files import Location
from candlewick.sources.payloads import read_payloads, stream_payloads
from candlewick.sources.required import read_with_required_columns
from candlewick.sources.tables import check_no_interrupted_swaps

# Default "now" for snapshot queries, fixed so that results are reproducible.
SNAPSHOT_TIMESTAMP = datetime(2024, 1, 10, 23, 45, tzinfo=UTC)
SNAPSHOT_DAY = SNAPSHOT_TIMESTAMP.date()

TABLE_SCHEMAS = {
    "payloads": schemas.PAYLOADS,
    "staged_bars": schemas.STAGED_BARS,
    "stored_prices": schemas.PRICES,
    "stored_signals": schemas.SIGNALS,
    "watchlists": schemas.WATCHLISTS,
    "backfill_requests": schemas.BACKFILL_REQUESTS,
    "feed_routes": schemas.FEED_ROUTES,
}


@dataclass(frozen=True)
class Snapshot:
    """Readers for the tables in ``folder``. Each table is a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def payloads(self) -> DataFrame:
        """Landed feed responses, from ``payloads.parquet`` or else ``payloads.jsonl``."""
        name, file_format = self._payload_files()
        return read_payloads(self.spark, f"{self.folder}/{name}", file_format)

    def staged_bars(self) -> DataFrame:
        """Read decoded batches pending a merge. Raises if any file is missing a bar column."""
        return self._staged(self.spark.read, self._path("staged_bars"))

    def stored_prices(self) -> DataFrame:
        """Read the price table from previous runs, or an empty DataFrame on the first run."""
        return self._read_if_present("stored_prices")

    def stored_signals(self) -> DataFrame:
        """Read the signal table from previous runs, or an empty DataFrame on the first run."""
        return self._read_if_present("stored_signals")

    def watchlists(self) -> DataFrame:
        """Read the raw watchlists: comma-separated symbols and their moving-average lengths."""
        return self._read("watchlists")

    def backfill_requests(self) -> DataFrame:
        """Read the raw, user-entered requests to backfill a date range."""
        return self._read("backfill_requests")

    def feed_routes(self) -> DataFrame:
        """Read the mapping from asset class to feeds, with their priority order."""
        return self._read("feed_routes")

    def payload_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read raw feed responses as a file stream."""
        name, file_format = self._payload_files()
        return stream_payloads(
            self.spark, self._pattern(name), file_format, files_per_batch
        )

    def stream(self, table: str) -> DataFrame:
        """Read a Parquet table as a file stream."""
        pattern = self._pattern(f"{table}.parquet")
        if table == "staged_bars":
            return self._staged(self.spark.readStream, pattern)
        return self.spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(pattern)

    def size(self, table: str) -> int:
        """Return the size of a Parquet table in bytes."""
        return Location(self.spark, self._path(table)).size()

    @staticmethod
    def _staged(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return read_with_required_columns(
            reader, path, schemas.STAGED_BARS, schemas.PRICES.names
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _pattern(self, name: str) -> str:
        """Build a glob matching only ``name``, since file streams reject a single-file path."""
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self.folder))
        return f"{escaped_folder}/{{{name}}}"

    def _read(self, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        return self.spark.read.schema(schema).parquet(self._path(table)).to(schema)

    def _read_if_present(self, table: str) -> DataFrame:
        if not self._has(f"{table}.parquet") and self._has("."):
            return schemas.empty_dataframe(self.spark, TABLE_SCHEMAS[table])
        check_no_interrupted_swaps(self.spark, self._path(table))
        return self._read(table)

    def _payload_files(self) -> tuple[str, str]:
        if not self._has("payloads.parquet") and self._has("payloads.jsonl"):
            return "payloads.jsonl", "json"
        return "payloads.parquet", "parquet"

    def _has(self, name: str) -> bool:
        return Location(self.spark, f"{self.folder}/{name}").exists()
