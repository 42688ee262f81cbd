"""Resolve landed responses into bars for each fetch: pagination, feed routing and failover.

Per-read and per-fetch decisions are computed by aggregating and joining the result back. This
avoids skew: a frequently polled symbol or a fetch with many pages never ends up in a single task.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from candlewick.frames import (
    prepare_lookup,
    broadcast_if_small,
    keep_greatest,
    skew_join,
)
from candlewick.functions.symbols import asset_class
from candlewick.operators.coverage import in_window, is_nonempty_window
from candlewick.schemas import BAR_KEY, BAR_VALUES
from candlewick.scratch import checkpoint
from candlewick.sources.decoding import Formats, decode, has_failed, is_bar
from candlewick.sources.formats import FORMATS
from candlewick.sources.payloads import (
    FETCH_KEY,
    READ_KEY,
    deduplicate_responses,
    is_usable,
    filter_scheduled,
    with_upper_symbol,
)

READ_RANK_COLUMNS = ("priority", "feed", "attempt")


@dataclass(frozen=True)
class FetchResults:
    """The results of a set of fetches.

    ``bars`` holds the bars of each fetch's selected read, including duplicate dates. ``routed``
    holds the raw responses from enabled feeds. ``failed`` has one row for each of those responses
    that is unusable or ``garbled`` (its body is malformed JSON).
    """

    bars: DataFrame
    routed: DataFrame
    failed: DataFrame

    def settled(self) -> Self:
        """Return a copy with ``bars`` checkpointed, for jobs that use them more than once."""
        return replace(self, bars=checkpoint(self.bars))

    def newest_bars(self) -> DataFrame:
        """Deduplicate bars by symbol and date, keeping the one from the latest fetch."""
        return keep_greatest(self.bars, BAR_KEY, ("fetched_at", *BAR_VALUES))

    def outcomes(self, df: DataFrame, key: str) -> DataFrame:
        """Add either ``prices``, the number of distinct dates fetched per ``key``, or an ``error``.

        An empty result is an error only if a malformed response may have caused it.
        """
        counts = self.bars.groupBy(key).agg(count_distinct("date").alias("dates"))
        parse_errors = (
            self.failed.filter("garbled")
            .groupBy(key)
            .agg(F.min("feed").alias("garbled_feed"))
        )
        message = concat(lit("No bars: invalid JSON from feed "), "garbled_feed")
        error = when(col("dates").isNull(), message)
        price_count = when(error.isNull(), coalesce("dates", lit(0)))
        joined = df.join(counts, key, "left").join(parse_errors, key, "left")
        return joined.select(
            *df.columns, price_count.alias("prices"), error.alias("error")
        )

    def with_response_counts(self, df: DataFrame, key: str) -> DataFrame:
        """Add the counts of distinct ``responses`` and ``failed_responses`` per ``key``."""
        distinct_responses = self.routed.select(key, "payload_id").distinct()
        combined = distinct_responses.unionByName(
            self.failed.select(key, "failed"), allowMissingColumns=True
        )
        counts = combined.groupBy(key).agg(
            count("payload_id").alias("responses"),
            count("failed").alias("failed_responses"),
        )
        return df.join(counts, key, "left").fillna(0, ["responses", "failed_responses"])


def route_feeds(symbols: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the enabled feeds for each symbol, numbered from 1 in failover order."""
    priority_window = Window.partitionBy("asset_class").orderBy("priority", "feed")
    ranked = routes.filter("enabled").withColumn(
        "try_order", row_number().over(priority_window)
    )
    classified = symbols.withColumn("asset_class", asset_class(col("symbol")))
    routed = classified.join(broadcast_if_small(ranked), "asset_class")
    return routed.select("symbol", "feed", "asset_class", "try_order")


def with_priority(rows: DataFrame, routes: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``priority`` by joining each row to the enabled route for its asset class and feed."""
    enabled_routes = broadcast_if_small(
        routes.filter("enabled").select("asset_class", "feed", "priority")
    )
    classified = rows.withColumn("asset_class", asset_class(col("symbol")))
    return classified.join(enabled_routes, ["asset_class", "feed"], how).drop(
        "asset_class"
    )


def concat_pages(payloads: DataFrame, formats: Formats = FORMATS) -> DataFrame:
    """Decode bars from all feeds into one schema, truncating each read at its first failed page.

    Later pages are dropped because loading them would leave a gap that no daily run fills. Few
    reads have such pages, so finding those reads first avoids shuffling the bodies by read key.
    Only multi-response reads are parsed for that check, so most bodies are parsed just once.
    """
    responses = with_upper_symbol(payloads.filter(col("feed").isin(*formats)))
    has_multiple_responses = F.min("payload_id") < F.max("payload_id")
    paged_reads = (
        responses.groupBy(*READ_KEY)
        .agg(has_multiple_responses.alias("several"))
        .filter("several")
    )
    paged_responses = skew_join(responses, prepare_lookup(paged_reads), READ_KEY)
    failed_page = F.min(when(has_failed(formats), col("page"))).alias("failed_page")
    cutoffs = (
        paged_responses.groupBy(*READ_KEY).agg(failed_page).dropna(subset="failed_page")
    )
    pages = skew_join(
        responses.filter(is_usable()), prepare_lookup(cutoffs), READ_KEY, "left"
    )
    valid_pages = deduplicate_responses(pages.filter(_precedes_failure("page")))
    bars = decode(valid_pages, formats).filter(is_bar())
    return bars.select("payload_id", *READ_KEY, "page", "date", *BAR_VALUES)


def get_scheduled_responses(payloads: DataFrame, windows: DataFrame) -> DataFrame:
    """Join daily fetch responses to their symbol's window, dropping symbols without one."""
    return with_upper_symbol(filter_scheduled(payloads)).join(
        prepare_lookup(windows), "symbol"
    )


def get_backfill_responses(payloads: DataFrame, windows: DataFrame) -> DataFrame:
    """Join backfill responses to their request's window, dropping reversed date ranges.

    Requests with an invalid (null) range are kept, but no date falls within their window.
    """
    non_reversed_windows = windows.filter(is_nonempty_window() | isnull("start_date"))
    return with_upper_symbol(payloads).join(
        non_reversed_windows, ["request_id", "symbol"]
    )


def decode_candidates(routed: DataFrame, formats: Formats = FORMATS) -> DataFrame:
    """Decode routed responses into in-window bars, plus one null-date row per failed response.

    Decoding is the expensive step of a load, so the result is checkpointed for reuse.
    """
    records = decode(deduplicate_responses(routed), formats)
    candidates = records.filter(col("failed") | (in_window() & is_bar()))
    return checkpoint(
        candidates.select(
            *READ_KEY, "priority", "page", "failed", "garbled", "date", *BAR_VALUES
        )
    )


def get_reads_with_bars(candidates: DataFrame) -> DataFrame:
    """Return the reads that have a bar before their first failed page, with ``failed_page``."""
    failed, page = col("failed"), col("page")
    reads = candidates.groupBy(*READ_KEY, "priority").agg(
        F.min(when(failed, page)).alias("failed_page"),
        F.min(when(~failed, page)).alias("first_page"),
    )
    return reads.filter(col("first_page").isNotNull() & _precedes_failure("first_page"))


def get_bars_for_reads(candidates: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the candidate bars of the given reads that precede each read's first failed page."""
    cutoffs = reads.select(*READ_KEY, "failed_page")
    bars = skew_join(candidates.filter(~col("failed")), cutoffs, READ_KEY)
    return bars.filter(_precedes_failure("page")).select(
        *READ_KEY, "priority", "date", *BAR_VALUES
    )


def select_best_read_bars(candidates: DataFrame) -> DataFrame:
    """Return the bars of each fetch's top-ranked non-empty read.

    Prices differ between feeds, so gaps in the selected read are never filled from another feed.
    """
    best_read = F.min(struct(*READ_RANK_COLUMNS, "failed_page")).alias("best")
    selected_reads = get_reads_with_bars(candidates).groupBy(*FETCH_KEY).agg(best_read)
    return get_bars_for_reads(candidates, selected_reads.select(*FETCH_KEY, "best.*"))


def apply_feed_failover(
    responses: DataFrame, routes: DataFrame, formats: Formats = FORMATS
) -> FetchResults:
    """Take all of a fetch's bars from its top-ranked read that has a bar in the window."""
    routed = with_priority(responses, routes)
    candidates = decode_candidates(routed, formats)
    return FetchResults(
        select_best_read_bars(candidates), routed, candidates.filter("failed")
    )


def _precedes_failure(page: str) -> Column:
    return col("failed_page").isNull() | (col(page) < col("failed_page"))
