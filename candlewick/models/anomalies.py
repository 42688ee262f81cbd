"""Anomaly scores for staged bars, used to quarantine suspicious ones before a merge.

Each metric's typical range is estimated from the symbol's stored history as a median and an
interquantile spread, which are robust to bad bars in that history. A symbol with little or no
history may be volatile, so it falls back to the spread of the market's more volatile symbols until
it has enough bars of its own.

A bar's price level is first compared with the nearest stored bars only, so a batch that is wrong
throughout cannot validate itself. A new level is confirmed once two feeds, or two batches with
different dates, report it within days of each other. The bars that pass are then combined with the
stored bars to form the baseline, and each bar is compared with the median of the few before it.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    greatest,
    isnull,
    last,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    sort_array,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from candlewick.frames import deduplicate_partitioned, full_outer_join, skew_join
from candlewick.functions.conditions import all_of
from candlewick.functions.numbers import positive_or_null, is_positive, sorted_median
from candlewick.operators.bars import (
    date_window,
    has_invalid_range,
    deduplicate_bars,
    cumulative_window,
)
from candlewick.schemas import BAR_KEY, BAR_PRECEDENCE, PRICE_COLUMNS
from candlewick.scratch import checkpoint

QUARANTINE_THRESHOLD = 10.0
MAX_SCORE = 100.0

# Minimum spread per metric, so that a flat history does not flag every move as an anomaly.
_MIN_SPREADS = {"price_jump": 0.005, "wide_range": 0.005, "odd_volume": 0.2}
_CLOSE_COLUMNS = ("close", "adj_close")
_LEVEL_COLUMNS = (*_CLOSE_COLUMNS, "volume")
_LOOKBACK = 5
_MIN_HISTORY_BARS = 60
_MIN_ACTIVE_RATIO = 0.9

# A price jump spans about this many days; volatility scales with the square root of time.
_MAX_JUMP_DAYS = 3
# Two reports of a price level agree if they are within this many days and this log ratio.
_AGREEMENT_WINDOW_DAYS = 4
_AGREEMENT_TOLERANCE = 0.1

# The median and the quantiles one standard deviation either side of it in a normal distribution.
_QUANTILES = [0.16, 0.5, 0.84]


def anomaly_scores(
    prices: DataFrame, batch: DataFrame, threshold: float = QUARANTINE_THRESHOLD
) -> DataFrame:
    """Add ``score``, ``reason`` and ``hold_back`` to every row of a conformed batch.

    The score is the bar's largest deviation in units of spread, and the reason names that metric.
    An invalid bar, such as one whose high is below its low, gets ``MAX_SCORE``. Batches are
    identified by ``load_ts`` and, if those columns exist, by ``batch_id`` and ``feed``.
    """
    history = checkpoint(_with_baseline_levels(deduplicate_bars(prices), lit(True)))
    symbol_stats = checkpoint(_compute_symbol_stats(history))
    spread_aggs = [
        percentile_approx(f"{name}.spread", _MIN_ACTIVE_RATIO).alias(name)
        for name in _MIN_SPREADS
    ]
    market_spreads = symbol_stats.agg(*spread_aggs).first()

    reference_closes = _compute_reference_closes(history, batch).join(
        symbol_stats, "symbol", "left"
    )
    days = F.abs(datediff("date", "anchor.date")) + _MAX_JUMP_DAYS
    level_shift = _price_change("anchor.{}") / sqrt(days / _MAX_JUMP_DAYS)
    level_scores = checkpoint(
        skew_join(batch, reference_closes, BAR_KEY, "left")
        .withColumns(
            {
                "fault": _validation_error(),
                "level": _normalize_deviation(
                    level_shift, "price_jump", market_spreads
                ),
            }
        )
        .withColumn("shifted", col("level") >= threshold)
    )
    confirmed_shifts = checkpoint(_confirmed(level_scores))
    staged_bars = skew_join(level_scores, confirmed_shifts, [*BAR_KEY, "close"], "left")
    staged_bars = staged_bars.fillna(False, "confirmed")

    deviations = {
        name: _normalize_deviation(
            value - zeroifnull(f"{name}.centre"), name, market_spreads
        )
        for name, value in _anomaly_metrics().items()
    }
    deviations["level_shift"] = col("level")
    for name in ("price_jump", "level_shift"):
        deviations[name] = when(col("confirmed"), 0.0).otherwise(deviations[name])
    score_structs = [
        struct(score.alias("score"), lit(name).alias("reason"))
        for name, score in deviations.items()
    ]
    scored_bars = (
        skew_join(
            staged_bars, _compute_baselines(history, staged_bars), BAR_KEY, "left"
        )
        .withColumn("worst", greatest(*score_structs))
        .withColumn(
            "score", when(isnull("fault"), col("worst.score")).otherwise(MAX_SCORE)
        )
    )
    return scored_bars.select(
        *batch.columns,
        "score",
        coalesce("fault", "worst.reason").alias("reason"),
        (col("score") >= threshold).alias("hold_back"),
    )


def _compute_reference_closes(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the median closes around the latest stored bar as of each staged date.

    Dates that precede the stored history fall back to the first stored bar.
    """
    centred_window = date_window().rowsBetween(-(_LOOKBACK // 2), _LOOKBACK // 2)
    closes = {
        name: collect_list(positive_or_null(col(name))).over(centred_window)
        for name in _CLOSE_COLUMNS
    }
    medians = [
        sorted_median(sort_array(values)).alias(name) for name, values in closes.items()
    ]
    valid_bars = history.filter(is_positive(col("close")))
    references = valid_bars.select(*BAR_KEY, struct("date", *medians).alias("anchor"))
    staged_dates = batch.select(*BAR_KEY, lit(True).alias("staged")).dropna().distinct()
    latest = last("anchor", True).over(cumulative_window(date_window()))
    earliest = F.min("anchor").over(Window.partitionBy("symbol"))
    timeline = full_outer_join(references, staged_dates, BAR_KEY).withColumn(
        "anchor", coalesce(latest, earliest)
    )
    return timeline.filter("staged").drop("staged")


def _confirmed(level_scores: DataFrame) -> DataFrame:
    """Return the symbol, date and close of each level shift confirmed by an independent source.

    A bar counts only if most valid staged versions of its date have also left the old level.
    """
    valid_bars = level_scores.filter(isnull("fault"))
    shift_ratios = valid_bars.groupBy(*BAR_KEY).agg(
        avg(col("shifted").cast("int")).alias("share")
    )
    shifted_bars = skew_join(
        valid_bars.filter("shifted"), shift_ratios.filter("share > 0.5"), BAR_KEY
    )

    def explode_buckets(value: Column, tolerance: float) -> Column:
        """Assign each value to two buckets, so that values within ``tolerance`` share one."""
        return explode(sequence(floor(value / tolerance), floor(value / tolerance) + 1))

    bucket_key = ["symbol", "stretch", "band"]
    bucketed = shifted_bars.withColumn(
        "stretch", explode_buckets(unix_date("date"), _AGREEMENT_WINDOW_DAYS)
    )
    bucketed = bucketed.withColumn(
        "band", explode_buckets(log("close"), _AGREEMENT_TOLERANCE)
    )
    feed_columns, batch_id_columns = (
        [name] if name in valid_bars.columns else [] for name in ("feed", "batch_id")
    )
    reports = bucketed.groupBy(
        *bucket_key, *feed_columns, *batch_id_columns, "load_ts"
    ).agg(F.max("date").alias("reach"))
    source_counts = reports.groupBy(*bucket_key).agg(
        count_distinct(struct(*feed_columns, "reach")).alias("many")
    )
    confirmed_bars = skew_join(bucketed, source_counts.filter("many > 1"), bucket_key)
    return confirmed_bars.select(
        *BAR_KEY, "close", lit(True).alias("confirmed")
    ).distinct()


def _compute_baselines(history: DataFrame, staged_bars: DataFrame) -> DataFrame:
    """Compute the baseline levels before each date from stored bars and trusted staged bars."""
    is_trusted = isnull("fault") & (~col("shifted") | col("confirmed"))
    columns = [*BAR_KEY, *BAR_PRECEDENCE]
    versions = history.select(*columns, lit(2).alias("trust")).union(
        staged_bars.dropna(subset="date").select(*columns, is_trusted.cast("int"))
    )
    bars = deduplicate_partitioned(versions, BAR_KEY, ("trust", *BAR_PRECEDENCE))
    baseline_columns = [f"usual_{name}" for name in _LEVEL_COLUMNS]
    return _with_baseline_levels(bars, col("trust") > 0).select(
        *BAR_KEY, *baseline_columns
    )


def _with_baseline_levels(bars: DataFrame, is_included: Column) -> DataFrame:
    lookback_window = date_window().rowsBetween(-_LOOKBACK, -1)
    recent_values = {
        f"usual_{name}": collect_list(
            when(is_included, positive_or_null(col(name)))
        ).over(lookback_window)
        for name in _LEVEL_COLUMNS
    }
    medians = {name: sorted_median(sort_array(name)) for name in recent_values}
    return bars.withColumns(recent_values).withColumns(medians)


def _price_change(baseline_template: str) -> Column:
    """Return the log change of the close or the adjusted close, whichever is smaller in magnitude.

    A stock split moves only one of the two, whereas a bad price moves both.
    """
    close_change, adj_close_change = (
        log(positive_or_null(col(n))) - log(baseline_template.format(n))
        for n in _CLOSE_COLUMNS
    )
    return when(
        F.abs(adj_close_change) < F.abs(close_change), adj_close_change
    ).otherwise(close_change)


def _anomaly_metrics() -> dict[str, Column]:
    return {
        "price_jump": _price_change("usual_{}"),
        "wide_range": log(positive_or_null(col("high")))
        - log(positive_or_null(col("low"))),
        "odd_volume": log(positive_or_null(col("volume"))) - log("usual_volume"),
    }


def _compute_symbol_stats(history: DataFrame) -> DataFrame:
    stat_aggs = []
    for name, value in _anomaly_metrics().items():
        quantiles = percentile_approx(value, _QUANTILES, 1000)
        spread = (quantiles[2] - quantiles[0]) / 2
        fields = (
            quantiles[1].alias("centre"),
            spread.alias("spread"),
            count(value).alias("bars"),
        )
        stat_aggs.append(struct(*fields).alias(name))
    return history.groupBy("symbol").agg(*stat_aggs)


def _normalize_deviation(deviation: Column, metric: str, market_spreads: Row) -> Column:
    """Scale the absolute deviation by the metric's spread; return 0 if there is no baseline."""
    if market_spreads[metric] is None:
        return lit(0.0)
    symbol_spread, num_bars = (
        zeroifnull(f"{metric}.{field}") for field in ("spread", "bars")
    )
    symbol_weight = least(num_bars / _MIN_HISTORY_BARS, lit(1.0))
    spread = symbol_spread * symbol_weight + market_spreads[metric] * (
        1 - symbol_weight
    )
    score = F.abs(deviation) / greatest(spread, lit(_MIN_SPREADS[metric]))
    return least(zeroifnull(score), lit(MAX_SCORE))


def _validation_error() -> Column:
    has_valid_prices = all_of(*[is_positive(col(name)) for name in PRICE_COLUMNS])
    return (
        when(col("date").isNull(), "undated")
        .when(~has_valid_prices.eqNullSafe(True), "bad_price")
        .when(has_invalid_range(), "bad_range")
        .when(col("volume") < 0, "negative_volume")
    )
