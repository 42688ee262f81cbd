"""Replay a series of daily runs in a single job to compute what they would have stored.

Each run starts after the watermark, the last date stored by earlier runs, and feed selection
depends on that start. This dependency is sequential, but it only needs each read's maximum date
(``reach``): a run selects its top-ranked read that extends past the watermark. The replay
therefore folds over a few dates per run and joins the bars to the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from candlewick.frames import keep_greatest
from candlewick.functions.dates import utc_date
from candlewick.operators import fetches
from candlewick.operators.fetches import READ_RANK_COLUMNS
from candlewick.schemas import BAR_KEY, BAR_VALUES

_RUN_KEY = ("symbol", "fetched_at")
_LOADS_TYPE = "array<struct<fetched_at:timestamp, feed:string, attempt:int, after:date, reach:date>>"


def replay_runs(
    payloads: DataFrame, start_dates: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return one row per loaded bar, with the ``fetched_at`` and ``feed`` of its run.

    ``start_dates`` holds each symbol's first missing date before the first run.
    """
    responses = fetches.get_scheduled_responses(payloads, start_dates)
    windowed = responses.withColumn("end_date", utc_date(col("fetched_at")))
    candidates = fetches.decode_candidates(fetches.with_priority(windowed, routes))
    bars = fetches.get_bars_for_reads(
        candidates, fetches.get_reads_with_bars(candidates)
    )

    max_reads_per_run = candidates.select("feed", "attempt").distinct().count()
    runs = _drop_redundant_runs(_rank_reads_per_run(bars), max_reads_per_run)
    sorted_runs = sort_array(collect_list(struct("fetched_at", "offers"))).alias("runs")
    loads = aggregate("runs", array().cast(_LOADS_TYPE), _append_next_load)
    selected_reads = (
        runs.groupBy("symbol").agg(sorted_runs).select("symbol", inline(loads))
    )

    is_new = col("after").isNull() | (col("date") > col("after"))
    loaded_bars = bars.join(selected_reads, [*_RUN_KEY, "feed", "attempt"]).filter(
        is_new
    )
    return keep_greatest(loaded_bars, BAR_KEY, (*BAR_VALUES, "fetched_at", "feed"))


def _rank_reads_per_run(bars: DataFrame) -> DataFrame:
    """Collect each run's reads and their max dates in rank order.

    Among reads with the same max date, only the top-ranked can be selected, so only it is kept.
    """
    reads = bars.groupBy(*_RUN_KEY, *READ_RANK_COLUMNS).agg(
        F.max("date").alias("reach")
    )
    best_reads = reads.groupBy(*_RUN_KEY, "reach").agg(
        F.min(struct(*READ_RANK_COLUMNS)).alias("read")
    )
    ranked_reads = sort_array(collect_list(struct("read", "reach")))
    return best_reads.groupBy(*_RUN_KEY).agg(ranked_reads.alias("offers"))


def _drop_redundant_runs(runs: DataFrame, max_reads_per_run: int) -> DataFrame:
    """Drop runs that cannot load anything, so a symbol's fold does not grow with its polling rate.

    Among runs with the same ``n`` max dates, each advances the watermark to another of those dates
    until none is left, so all but the first ``n`` are no-ops. ``max_reads_per_run`` is an upper
    bound on ``n``; because it is a constant, Spark can drop those runs before the shuffle.
    """
    same_dates_window = Window.partitionBy("symbol", "offers.reach").orderBy(
        "fetched_at"
    )
    run_number = col("turn")
    numbered = runs.withColumn("turn", row_number().over(same_dates_window))
    return numbered.filter(
        (run_number <= max_reads_per_run) & (run_number <= size("offers"))
    )


def _append_next_load(loads: Column, run: Column) -> Column:
    """Append to ``loads`` the run's top-ranked read that extends past the watermark, if any."""
    watermark = try_element_at(loads, lit(-1)).reach
    eligible_reads = F.filter(
        run.offers, lambda x: watermark.isNull() | (x.reach > watermark)
    )
    next_load = transform(
        F.slice(eligible_reads, 1, 1),
        lambda best: struct(
            run.fetched_at, best.read.feed, best.read.attempt, watermark, best.reach
        ),
    )
    return concat(loads, next_load.cast(_LOADS_TYPE))
