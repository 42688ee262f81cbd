"""Feed quality audits: response metrics, cross-feed discrepancies and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    size,
    struct,
    upper,
    when,
    xxhash64,
)

from candlewick.frames import prepare_lookup, keep_greatest, full_outer_join, skew_join
from candlewick.functions.dates import utc_date
from candlewick.functions.numbers import is_positive
from candlewick.operators.coverage import in_window
from candlewick.operators.fetches import concat_pages, with_priority
from candlewick.schemas import BAR_KEY
from candlewick.sources.payloads import (
    HTTP_OK,
    deduplicate_responses,
    filter_scheduled,
    with_upper_symbol,
)

# 2**15 HyperLogLog buckets give a standard error of 0.6%.
_SKETCH_BITS = 15


def feed_scorecard(
    payloads: DataFrame, windows: DataFrame, routes: DataFrame
) -> DataFrame:
    """Summarize scheduled fetches per feed and UTC day.

    Counts the fetches in which the feed was queried, returned bars and was selected as the source.
    """
    scheduled_df = filter_scheduled(payloads)
    fetch_keys = ["symbol", "fetched_at", "feed"]
    response_counts_df = (
        deduplicate_responses(with_upper_symbol(scheduled_df))
        .groupBy(*fetch_keys)
        .agg(
            count("*").alias("responses"),
            count_if(col("status") == HTTP_OK).alias("ok"),
        )
    )
    bar_counts_df = (
        skew_join(
            concat_pages(scheduled_df), prepare_lookup(windows), ["symbol"], "left"
        )
        .groupBy(*fetch_keys)
        .agg(count("*").alias("bars"), bool_or(in_window()).alias("in_window"))
    )
    is_eligible = col("in_window") & col("priority").isNotNull()
    rank = when(is_eligible, struct("priority", "feed"))
    # Window partitions are small: each fetch has at most one row per known feed here.
    is_selected = rank == F.min(rank).over(Window.partitionBy("symbol", "fetched_at"))
    flagged_df = with_priority(bar_counts_df, routes, "left").withColumn(
        "supplies", is_selected
    )
    return (
        response_counts_df.join(flagged_df, fetch_keys, "left")
        .groupBy("feed", utc_date(col("fetched_at")).alias("day"))
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("ok").alias("answered"),
            count("*").alias("fetches"),
            count("bars").alias("with_bars"),
            coalesce(F.sum("bars"), lit(0)).alias("bars"),
            count_if("supplies").alias("supplied"),
        )
    )


def feed_disagreement(payloads: DataFrame) -> DataFrame:
    """Measure the spread between feeds' latest closes on the same dates, per symbol and feed pair."""
    # Each bar has at most one quote per known feed, so explode pairs instead of self-joining.
    quotes_df = (
        _get_latest_closes(payloads, "feed")
        .groupBy(*BAR_KEY)
        .agg(collect_list(struct("feed", "close")).alias("quotes"))
        .filter(size("quotes") > 1)
    )
    pairs_df = (
        quotes_df.select("*", inline("quotes").alias("feed_a", "close_a"))
        .select("*", inline("quotes").alias("feed_b", "close_b"))
        .filter(col("feed_a") < col("feed_b"))
    )
    spread = greatest("close_a", "close_b") / least("close_a", "close_b")
    return pairs_df.groupBy("symbol", "feed_a", "feed_b").agg(
        count("*").alias("days"),
        count_if(col("close_a") != col("close_b")).alias("differing_days"),
        avg(spread).alias("mean_spread"),
        F.max(spread).alias("max_spread"),
    )


def late_bars(payloads: DataFrame, bars: DataFrame) -> DataFrame:
    """Find late-arriving closes from scheduled fetches that fill a gap or correct a stored value.

    Only dates within a symbol's stored date range are reported. The daily run ignores these closes
    because they precede its fetch window; a backfill would load them.
    """
    incoming_df = _get_latest_closes(filter_scheduled(payloads)).select(
        *BAR_KEY, "feed", col("close").alias("offered_close")
    )
    stored_df = bars.select(
        *BAR_KEY, col("date").alias("stored_on"), col("close").alias("stored_close")
    )
    symbol_window = Window.partitionBy("symbol")
    incoming_close = col("offered_close")
    stored_range = F.min("stored_on").over(symbol_window), F.max("stored_on").over(
        symbol_window
    )
    is_changed = incoming_close.isNotNull() & ~incoming_close.eqNullSafe(
        col("stored_close")
    )
    change_type = when(col("stored_on").isNull(), "missing").otherwise("corrected")
    return (
        full_outer_join(incoming_df, stored_df, BAR_KEY)
        .withColumn("in_span", col("date").between(*stored_range))
        .filter(col("in_span") & is_changed)
        .select(
            *BAR_KEY, change_type.alias("kind"), "feed", incoming_close, "stored_close"
        )
    )


def staged_coverage(batches: DataFrame) -> DataFrame:
    """Count staged rows and estimate distinct symbols and bars per feed, by load day and overall.

    Overall estimates merge the daily HyperLogLog sketches, so the batches are scanned only once.
    """
    symbol = upper("symbol")
    daily_df = (
        batches.filter(col("date").isNotNull())
        .groupBy("feed", utc_date(col("load_ts")).alias("day"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(symbol), _SKETCH_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64(symbol, "date"), _SKETCH_BITS).alias("bars"),
        )
    )
    periods = array(col("day").cast("string"), lit("all"))
    return (
        daily_df.withColumn("period", explode(periods))
        .groupBy("feed", "period")
        .agg(
            F.sum("rows").alias("staged_rows"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbols"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("bars"),
        )
    )


def _get_latest_closes(payloads: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid close for each bar, optionally per ``extra_keys`` such as feed."""
    valid_df = concat_pages(payloads).filter(is_positive(col("close")))
    order_cols = [
        name
        for name in ("fetched_at", "payload_id", "close", "feed")
        if name not in extra_keys
    ]
    return keep_greatest(valid_df, (*BAR_KEY, *extra_keys), order_cols)
