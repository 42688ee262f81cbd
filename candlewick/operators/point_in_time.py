"""Point-in-time signals as of the end of each load day, excluding later corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    least,
    row_number,
    sequence,
    shiftright,
    unix_date,
    when,
)

from candlewick.frames import keep_greatest, skew_join
from candlewick.functions.dates import utc_date
from candlewick.functions.means import Mean, price_terms
from candlewick.operators.bars import date_window, get_precedence_columns
from candlewick.operators.signals import (
    DEFAULT_LENGTHS,
    FAST_MEAN,
    SLOW_MEAN,
    Lengths,
    crossover_columns,
)
from candlewick.schemas import BAR_KEY
from candlewick.scratch import checkpoint


def point_in_time_signals(
    prices: DataFrame, batches: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Return each symbol's latest signal as of each UTC day on which one of its batches was loaded.

    To avoid rebuilding the history for each day, a bar version is exploded only to the days on
    which it can be in the lookback window. This yields about one window of rows per output row.
    """
    staged = _with_load_day(batches)
    all_loads = _with_load_day(prices).unionByName(staged)
    versions = checkpoint(
        keep_greatest(
            all_loads, (*BAR_KEY, "load_day"), get_precedence_columns("close")
        )
    )
    load_day = col("load_day")
    expiry_date = col("ends_on")
    report_days = staged.groupBy("symbol", _date_bucket(load_day)).agg(
        collect_set(load_day).alias("days")
    )
    load_ranges = staged.groupBy("symbol").agg(
        F.min(load_day).alias("first"), F.max(load_day).alias("last")
    )

    valid_from = greatest(load_day, "first")
    valid_to = least(date_sub(expiry_date, 1), "last")
    bucketed_versions = (
        skew_join(_with_expiry_date(versions, lengths.longest), load_ranges, ["symbol"])
        .filter(valid_from <= valid_to)
        .withColumn(
            "stretch",
            explode(sequence(_date_bucket(valid_from), _date_bucket(valid_to))),
        )
    )
    active_versions = skew_join(bucketed_versions, report_days, ["symbol", "stretch"])
    active_days = F.filter("days", lambda day: day.between(valid_from, valid_to))
    terms = dict(zip(Mean("own").columns, price_terms("close")))
    daily_versions = active_versions.withColumns(terms).withColumn(
        "known_on", explode(active_days)
    )

    recency_window = Window.partitionBy("symbol", "known_on").orderBy(desc("date"))
    sums = [
        F.sum(when(col("depth") <= length, col(term))).alias(name)
        for mean, length in ((FAST_MEAN, lengths.fast), (SLOW_MEAN, lengths.slow))
        for name, term in zip(mean.columns, terms)
    ]
    signal_columns = crossover_columns()
    return (
        daily_versions.withColumn("depth", row_number().over(recency_window))
        .groupBy("symbol", "known_on")
        .agg(F.max("date").alias("as_of"), *sums)
        .withColumns(signal_columns)
        .select("symbol", "known_on", "as_of", *signal_columns)
    )


def _with_load_day(bars: DataFrame) -> DataFrame:
    dated = bars.dropna(subset=["date", "load_ts"]).select(
        *BAR_KEY, *get_precedence_columns("close")
    )
    return dated.withColumn("load_day", utc_date(col("load_ts")))


def _with_expiry_date(versions: DataFrame, lookback: int) -> DataFrame:
    """Add ``ends_on``, a day from which a version is guaranteed to be unused; null if none exists.

    A version expires when it is superseded or when the next ``lookback`` bars have all been loaded.
    The only per-symbol window runs over distinct dates, not versions, to bound its partition size.
    """
    superseded_on = lead("load_day").over(
        Window.partitionBy(*BAR_KEY).orderBy("load_day")
    )
    next_bars = date_window().rowsBetween(1, lookback)
    evicted_on = when(
        count("*").over(next_bars) == lookback, F.max("known").over(next_bars)
    )
    first_loads = versions.groupBy(*BAR_KEY).agg(F.min("load_day").alias("known"))
    eviction_dates = first_loads.select(*BAR_KEY, evicted_on.alias("buried_on"))
    joined = versions.join(eviction_dates, list(BAR_KEY))
    return joined.withColumn("ends_on", least(superseded_on, "buried_on"))


def _date_bucket(day: Column) -> Column:
    """Return a 16-day bucket join key, so versions are not joined to all of a symbol's days."""
    return shiftright(unix_date(day), 4).alias("stretch")
