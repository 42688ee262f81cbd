"""Data quality checks for stored price histories."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from candlewick.frames import prepare_lookup
from candlewick.functions.conditions import any_of
from candlewick.functions.dates import utc_date
from candlewick.functions.numbers import is_finite, is_positive, sorted_median
from candlewick.functions.symbols import is_coin
from candlewick.operators.bars import date_window, has_invalid_range, cumulative_window
from candlewick.schemas import BAR_KEY, PRICE_COLUMNS
from candlewick.scratch import checkpoint


def quality_audit(prices: DataFrame) -> DataFrame:
    """Count the raw rows that fail each check, per symbol. A row may fail several checks."""
    price_cols = [col(name) for name in PRICE_COLUMNS]
    has_date = col("date").isNotNull()
    checks = {
        "missing_price": any_of(
            *[price.isNull() | ~is_finite(price) for price in price_cols]
        ),
        "nonpositive_price": any_of(
            *[is_finite(price) & (price <= 0) for price in price_cols]
        ),
        "bad_range": has_invalid_range(),
        "bad_volume": col("volume").isNull() | (col("volume") < 0),
    }
    daily_counts = prices.groupBy(*BAR_KEY).agg(
        count("*").alias("rows"),
        *[count_if(condition).alias(name) for name, condition in checks.items()],
    )
    row_count = col("rows")
    return daily_counts.groupBy("symbol").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(when(has_date, 0).otherwise(row_count)).alias("undated"),
        F.sum(when(has_date, row_count - 1).otherwise(0)).alias("surplus"),
        *[F.sum(name).alias(name) for name in checks],
    )


def history_gaps(bars: DataFrame) -> DataFrame:
    """Return the gaps in each symbol's history as date ranges to backfill.

    Cryptocurrencies are expected to have a bar every day. Stocks are expected to have one on market
    days, which are inferred from the data to avoid maintaining a holiday calendar.
    """
    bar_dates = bars.select(*BAR_KEY).withColumns(
        {
            "is_first": lag("date").over(date_window()).isNull(),
            "next_date": lead("date").over(date_window()),
        }
    )
    calendar_gap = datediff("next_date", "date") - 1
    candidate_gaps = bar_dates.filter(calendar_gap > 0)
    is_crypto = is_coin(col("symbol"))

    calendar = prepare_lookup(_build_market_calendar(bar_dates.filter(~is_crypto)))
    start_lookup = calendar.select("date", "next_market_day", "market_days_through")
    end_lookup = calendar.withColumnRenamed("date", "next_date").select(
        "next_date", "previous_market_day", "market_days_before"
    )
    gaps = candidate_gaps.join(start_lookup, "date", "left").join(
        end_lookup, "next_date", "left"
    )
    start = when(is_crypto, date_add("date", 1)).otherwise(col("next_market_day"))
    end = when(is_crypto, date_sub("next_date", 1)).otherwise(
        col("previous_market_day")
    )
    market_gap = col("market_days_before") - col("market_days_through")
    return gaps.select(
        "symbol",
        start.alias("start_date"),
        end.alias("end_date"),
        when(is_crypto, calendar_gap).otherwise(market_gap).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def unfinished_bar_ranges(bars: DataFrame) -> DataFrame:
    """Return consecutive bars loaded before their UTC day ended, as date ranges to backfill."""
    is_complete = col("load_ts").isNull() | (utc_date(col("load_ts")) > col("date"))
    return (
        bars.withColumn(
            "run", count_if(is_complete).over(cumulative_window(date_window()))
        )
        .filter(~is_complete)
        .groupBy("symbol", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
        )
        .drop("run")
    )


def suggested_backfills(bars: DataFrame, within_days: int = 7) -> DataFrame:
    """Return date ranges covering all gaps, unfinished bars and spikes, with their ``causes``.

    Each download has a fixed cost, so nearby ``findings`` are merged into one range.
    """
    bars, date_col = checkpoint(bars), col("date")
    findings = {
        "gap": history_gaps(bars),
        "unfinished": unfinished_bar_ranges(bars),
        "spike": price_spikes(bars).withColumns(
            {"start_date": date_col, "end_date": date_col}
        ),
    }
    labelled_dfs = [
        df.select("symbol", "start_date", "end_date", lit(cause).alias("cause"))
        for cause, df in findings.items()
    ]
    window = Window.partitionBy("symbol").orderBy("start_date")
    max_prior_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        reduce(DataFrame.union, labelled_dfs)
        .withColumn("apart", datediff("start_date", max_prior_end) > within_days)
        .withColumn("stretch", count_if("apart").over(window))
        .groupBy("symbol", "stretch")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            count("*").alias("findings"),
            array_join(sort_array(collect_set("cause")), ",").alias("causes"),
        )
        .drop("stretch")
    )


def price_spikes(
    bars: DataFrame, neighbours: int = 5, factor: float = 4.0
) -> DataFrame:
    """Return closes more than ``factor`` times above or below their centred rolling median."""
    close = col("close")
    median = col("median_close")
    window_closes = collect_list(close).over(
        date_window().rowsBetween(-neighbours, neighbours)
    )
    return (
        bars.filter(is_positive(close))
        .withColumn("around", window_closes)
        .filter(size("around") >= 3)
        .select(
            *BAR_KEY, close, sorted_median(sort_array("around")).alias("median_close")
        )
        .filter((close > median * factor) | (close < median / factor))
    )


def split_events(bars: DataFrame, low: float = 0.9, high: float = 1.1) -> DataFrame:
    """Return bars where ``adj_close / close`` changes by a ratio outside ``low`` to ``high``."""
    close = col("close")
    adj_close = col("adj_close")
    change_ratio = col("step")
    adj_factor = adj_close / close
    factor_changes = bars.filter(is_positive(close) & is_positive(adj_close)).select(
        *BAR_KEY,
        lag("date").over(date_window()).alias("previous_date"),
        try_divide(adj_factor, lag(adj_factor).over(date_window())).alias("step"),
    )
    return factor_changes.filter((change_ratio > high) | (change_ratio < low))


def _build_market_calendar(stock_dates: DataFrame) -> DataFrame:
    """Return each stored date with its cumulative market day counts and adjacent market days.

    A market day is a date stored for more than half of the stocks whose date range includes it.
    The unpartitioned windows process one row per date, regardless of the number of symbols.
    """
    daily_counts = stock_dates.groupBy("date").agg(
        count("*").alias("stored"),
        count_if("is_first").alias("begun"),
        count_if(col("next_date").isNull()).alias("ended"),
    )
    asc_window = Window.orderBy("date")
    desc_window = Window.orderBy(desc("date"))
    active_stocks = F.sum(col("begun") - col("ended")).over(
        cumulative_window(asc_window)
    ) + col("ended")
    calendar = daily_counts.withColumn(
        "market_day", when(col("stored") * 2 > active_stocks, col("date"))
    )
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return calendar.select(
        "date",
        count("market_day").over(preceding_window).alias("market_days_before"),
        count("market_day")
        .over(cumulative_window(asc_window))
        .alias("market_days_through"),
        F.max("market_day").over(preceding_window).alias("previous_market_day"),
        F.min("market_day").over(following_window).alias("next_market_day"),
    )
