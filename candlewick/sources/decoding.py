"""Decode response bodies into bars for all feeds in a single pass, without a shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, get, when

from candlewick.functions import json_values as json
from candlewick.functions.dates import epoch_date, parse_date
from candlewick.functions.numbers import (
    are_numbers,
    parse_integer,
    parse_number,
    round_volume,
)
from candlewick.functions.sql_text import literal
from candlewick.schemas import BAR_VALUES
from candlewick.sources.formats import FORMATS, FeedFormat
from candlewick.sources.payloads import (
    deduplicate_responses,
    is_usable,
    with_upper_symbol,
)

Formats = Mapping[str, FeedFormat]


def decode(responses: DataFrame, formats: Formats = FORMATS) -> DataFrame:
    """Explode each response into one row per record, or a single row of nulls if it has none.

    The ``body`` column is replaced by the bar columns and:

    * ``failed``: the response is unusable or unparseable, which terminates its read;
    * ``garbled``: the response succeeded, but a body expected to be JSON is not valid JSON;
    * ``reason``: why the record was rejected ("shape", "date" or "number"); null for a valid bar;
    * ``record_key`` and ``record``: the record's key or index in the body, and its JSON text.
    """
    # explode() evaluates the document and date once, so filter pushdown cannot repeat the parsing.
    parsed = responses.withColumn("document", explode(array(_parse_document(formats))))
    failed = col("document").isNull()
    records = (
        parsed.withColumns({"failed": failed, "garbled": failed & is_usable()})
        .selectExpr("*", f"inline_outer({_records_sql(formats)})")
        .drop("body", "document")
        .withColumn("date", explode(array(_parse_record_date(formats))))
    )
    value_cols = {
        name: parse_number(get("cells", index))
        for index, name in enumerate(BAR_VALUES, 1)
    }
    return (
        records.withColumns(
            {
                "reason": _rejection_reason(formats),
                "record": expr(json.to_json_text("source")),
            }
        )
        .withColumns(value_cols)
        .withColumn("volume", round_volume(col("volume")))
        .drop("cells", "source")
    )


def is_bar() -> Column:
    """Return whether a row from :func:`decode` is a valid bar."""
    return col("reason").isNull()


def has_failed(formats: Formats = FORMATS) -> Column:
    """Compute the ``failed`` flag of :func:`decode` for a raw response without exploding it."""
    return _parse_document(formats).isNull()


def decode_feeds(payloads: DataFrame, formats: Formats) -> DataFrame:
    """Deduplicate and :func:`decode` the usable responses from the given feeds."""
    usable = payloads.filter(col("feed").isin(*formats) & is_usable())
    return decode(deduplicate_responses(with_upper_symbol(usable)), formats)


def get_record_wise_formats(formats: Formats = FORMATS) -> Formats:
    """Return the formats that reject a whole record if any of its numbers is invalid."""
    return {
        feed: feed_format
        for feed, feed_format in formats.items()
        if feed_format.needs_all_numbers
    }


def find_malformed_records(
    payloads: DataFrame, formats: Formats = FORMATS
) -> DataFrame:
    """Return the records rejected by record-wise formats, with the reason and their JSON text."""
    records = decode_feeds(payloads, get_record_wise_formats(formats))
    return records.filter(col("record_key").isNotNull() & ~is_bar()).select(
        "payload_id", "record_key", "symbol", "feed", "reason", "record"
    )


def _parse_document(formats: Formats) -> Column:
    is_plain_text = col("feed").isin(
        [feed for feed in formats if not formats[feed].is_json]
    )
    parsed = when(is_plain_text, col("body")).otherwise(expr(json.parse("body")))
    return when(is_usable(), parsed)


def _records_sql(formats: Formats) -> str:
    return _case_by_feed_sql(
        {feed: feed_format.records("document") for feed, feed_format in formats.items()}
    )


def _parse_record_date(formats: Formats) -> Column:
    units_by_feed = {
        feed: f"bigint({feed_format.epoch_units or 'NULL'})"
        for feed, feed_format in formats.items()
    }
    raw_date = get("cells", 0)
    units_per_day = expr(_case_by_feed_sql(units_by_feed))
    date_from_epoch = epoch_date(parse_integer(raw_date), units_per_day)
    return when(units_per_day.isNull(), parse_date(raw_date)).otherwise(date_from_epoch)


def _rejection_reason(formats: Formats) -> Column:
    is_permissive = ~col("feed").isin(list(get_record_wise_formats(formats)))
    return (
        when(col("cells").isNull(), "shape")
        .when(col("date").isNull(), "date")
        .when(
            is_permissive
            | are_numbers(F.slice("cells", 2, len(BAR_VALUES)), len(BAR_VALUES)),
            None,
        )
        .otherwise("number")
    )


def _case_by_feed_sql(sql_by_feed: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN {literal(feed)} THEN {sql}" for feed, sql in sql_by_feed.items()
    )
    return f"CASE feed {branches} END"
