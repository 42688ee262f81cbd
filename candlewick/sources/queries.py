"""Queries that read and decode the landed feed responses of a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from candlewick.schemas import BAR_VALUES
from candlewick.scratch import create_work_folder
from candlewick.sources import decoding
from candlewick.sources.editions import publish
from candlewick.sources.formats import FORMATS
from candlewick.sources.payloads import (
    deduplicate_responses,
    is_usable,
    with_upper_symbol,
)
from candlewick.sources.snapshot import Snapshot


def scan_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated usable responses with their body size in bytes."""
    usable = Snapshot(spark, folder).payloads().filter(is_usable())
    with_body_size = usable.withColumn("body_bytes", octet_length("body").cast("long"))
    return deduplicate_responses(
        with_upper_symbol(with_body_size).drop("status", "body")
    )


def bars_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bars from the plain CSV feed. Invalid numbers become null and the row is kept."""
    return _decode_feed_bars(spark, folder, "csv")


def bars_from_adjusted_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bars from the CSV feed that has adjusted closes and one or more header rows."""
    return _decode_feed_bars(spark, folder, "adjusted_csv")


def bars_from_column_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bars from the candle feed that sends one array per column."""
    return _decode_feed_bars(spark, folder, "column_arrays")


def bars_from_crypto_map(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bars from the crypto feed that maps dates to named fields."""
    return _decode_feed_bars(spark, folder, "crypto_map")


def bars_from_equity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bars from the equity feed that maps dates to named fields, with adjusted closes."""
    return _decode_feed_bars(spark, folder, "equity_map")


def bars_from_row_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bars from the exchange feed that sends one positional array per day."""
    return _decode_feed_bars(spark, folder, "row_arrays")


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Decode bars from the three record-wise feeds, dropping malformed records."""
    return _decode_feed_bars(spark, folder, *decoding.get_record_wise_formats())


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write malformed records and their rejection reasons to a quarantine table and return it."""
    malformed = decoding.find_malformed_records(Snapshot(spark, folder).payloads())
    return publish(malformed, create_work_folder(spark, "quarantine"))


def _decode_feed_bars(spark: SparkSession, folder: str, *feeds: str) -> DataFrame:
    payloads = Snapshot(spark, folder).payloads()
    records = decoding.decode_feeds(payloads, {feed: FORMATS[feed] for feed in feeds})
    return records.filter(decoding.is_bar()).select(
        "payload_id", "symbol", "date", *BAR_VALUES
    )
