"""Backtests of the crossover strategy, which is long for each bar that follows a BUY signal.

Positions use only the previous bar's signal, never the look-ahead label. Transaction costs and
short positions are not modeled.
"""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    product,
    struct,
    when,
    year,
)

from candlewick.analytics.regimes import signal_changed, signal_history
from candlewick.functions.means import Mean
from candlewick.operators.bars import date_window, with_price_ratio
from candlewick.operators.signals import (
    BUY,
    DEFAULT_LENGTHS,
    Lengths,
    with_trailing_means,
)

PARAMETER_GRID = tuple(
    Lengths(fast, slow)
    for fast in (5, 10, 20, 50)
    for slow in (20, 50, 100, 200)
    if fast < slow
)

# With more comparisons per projection, codegen emits a method too large for the JVM to compile.
_PAIRS_PER_STEP = 5


def crossover_backtest(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compare the crossover strategy's cumulative growth with buy-and-hold for each symbol."""
    is_long = col("previous_signal") == BUY
    return (
        signal_history(with_price_ratio(bars), lengths)
        .groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            count_if(is_long).alias("held_bars"),
            count_if(signal_changed() & ~is_long).alias("entries"),
            _cumulative_growth(is_long).alias("strategy_growth"),
            _cumulative_growth(lit(True)).alias("hold_growth"),
        )
    )


def window_length_sweep(
    bars: DataFrame, grid: Sequence[Lengths] = PARAMETER_GRID
) -> DataFrame:
    """Backtest every pair of window lengths on every symbol in a single pass over the bars."""

    def build_metrics(is_buy: Column, is_long: Column) -> list[Column]:
        return [
            count_if(is_buy).alias("buy_bars"),
            count_if(is_buy != is_long).alias("switches"),
            _cumulative_growth(is_long).alias("strategy_growth"),
        ]

    metrics_df = (
        _with_grid_signals(bars, grid)
        .groupBy("symbol")
        .agg(_build_pair_metrics(grid, build_metrics))
    )
    return metrics_df.select("symbol", inline("pairs"))


def walk_forward_lengths(
    bars: DataFrame,
    grid: Sequence[Lengths] = PARAMETER_GRID,
    default: Lengths = DEFAULT_LENGTHS,
) -> DataFrame:
    """Run a yearly walk-forward test of the best window lengths against the default pair.

    For each symbol and year, select the pair with the most correct direction predictions in prior
    years. Ties are broken by the smaller slow length, then the smaller fast length.
    """
    is_up = col("ratio") > 1
    yearly_df = (
        _with_grid_signals(bars, [*grid, default])
        .filter(is_up.isNotNull())
        .groupBy("symbol", year("date").alias("year"))
        .agg(
            count("*").alias("moves"),
            count_if(col(_held_column_name(default)) == is_up).alias("default_hits"),
            _build_pair_metrics(
                grid, lambda _, is_long: [count_if(is_long == is_up).alias("hits")]
            ),
        )
        .select("symbol", "year", "moves", "default_hits", inline("pairs"))
    )
    year_window = Window.partitionBy("symbol", "fast_len", "slow_len").orderBy("year")
    prior_hits = F.sum("hits").over(
        year_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pair_result = struct("fast_len", "slow_len", "moves", "hits", "default_hits")
    best_result = min_by(pair_result, struct(-col("record"), "slow_len", "fast_len"))
    return (
        yearly_df.withColumn("record", prior_hits)
        .filter(col("record").isNotNull())
        .groupBy("symbol", "year")
        .agg(best_result.alias("chosen"))
        .select("symbol", "year", "chosen.*")
    )


def _cumulative_growth(is_long: Column) -> Column:
    return coalesce(product(when(is_long, col("ratio"))), lit(1.0))


def _buy_column_name(pair: Lengths) -> str:
    return f"buy_{pair.fast}_{pair.slow}"


def _held_column_name(pair: Lengths) -> str:
    return f"held_{pair.fast}_{pair.slow}"


def _with_grid_signals(bars: DataFrame, grid: Sequence[Lengths]) -> DataFrame:
    """Add buy and held flag columns for each pair of window lengths.

    The wide format avoids duplicating rows and lets pairs reuse the same moving averages.
    """
    means = {n: Mean(f"last_{n}") for pair in grid for n in (pair.fast, pair.slow)}
    window = date_window()
    df = with_trailing_means(
        with_price_ratio(bars), {mean: n for n, mean in means.items()}, window
    )
    for batch in batched(dict.fromkeys(grid), _PAIRS_PER_STEP):
        buy_cols = {
            _buy_column_name(pair): means[pair.fast].exceeds(means[pair.slow])
            for pair in batch
        }
        held_cols = {
            _held_column_name(pair): lag(_buy_column_name(pair)).over(window)
            for pair in batch
        }
        df = df.withColumns(buy_cols).withColumns(held_cols)
    return df


def _build_pair_metrics(
    grid: Sequence[Lengths], metrics_fn: Callable[[Column, Column], list[Column]]
) -> Column:
    pair_structs = [
        struct(
            lit(pair.fast).alias("fast_len"),
            lit(pair.slow).alias("slow_len"),
            *metrics_fn(col(_buy_column_name(pair)), col(_held_column_name(pair))),
        )
        for pair in dict.fromkeys(grid)
    ]
    return array(*pair_structs).alias("pairs")
