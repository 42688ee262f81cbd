"""Watchlist portfolio analytics. ``members`` has one row per ``watchlist_id`` and ``symbol``."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    product,
    row_number,
    sequence,
    size,
    struct,
    trunc,
    unix_date,
    when,
)

from candlewick.analytics.regimes import signal_history
from candlewick.frames import salted_join
from candlewick.functions.kernels import CORRELATION_SCHEMA, correlate_tiles
from candlewick.operators.bars import with_price_ratio
from candlewick.operators.signals import BUY, DEFAULT_LENGTHS, Lengths


def watchlist_performance(
    members: DataFrame, bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Compute each watchlist's equal-weight monthly growth, always invested and only after a BUY.

    The join fans a symbol's bars out to every watchlist that contains it, so they are first
    collected into one row per month to reduce the number of shuffled rows.
    """
    ratio = col("ratio")
    strategy_ratio = (
        when(col("previous_signal") == BUY, ratio).otherwise(1.0).alias("followed")
    )
    monthly_df = (
        signal_history(with_price_ratio(bars), lengths)
        .filter(ratio.isNotNull())
        .groupBy("symbol", trunc("date", "month").alias("month"))
        .agg(collect_list(struct("date", ratio, strategy_ratio)).alias("moves"))
    )
    return (
        salted_join(members.select("watchlist_id", "symbol"), monthly_df, "symbol")
        .repartition("watchlist_id", "month")
        .select("watchlist_id", "month", inline("moves"))
        .groupBy("watchlist_id", "month", "date")
        .agg(avg(ratio).alias("hold"), avg("followed").alias("strategy"))
        .groupBy("watchlist_id", "month")
        .agg(
            count("*").alias("days"),
            product("hold").alias("hold_growth"),
            product("strategy").alias("strategy_growth"),
        )
    )


def watchlist_correlations(
    members: DataFrame, bars: DataFrame, min_days: int = 30, tile_size: int = 96
) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a watchlist.

    Joining symbol pairs to their daily returns would shuffle each series once per pair. Instead,
    each watchlist is split into tiles of symbols, and each task correlates two tiles. A series is
    then shuffled once per tile in its watchlist, and task size is independent of watchlist size.
    """
    ratios_df = with_price_ratio(bars).filter(col("ratio").isNotNull())
    series_df = (
        ratios_df.groupBy("symbol")
        .agg(
            collect_list(struct(unix_date("date").alias("day"), "ratio")).alias("moves")
        )
        .filter(size("moves") >= min_days)
        .select(
            "symbol", col("moves.day").alias("days"), col("moves.ratio").alias("ratios")
        )
    )

    def correlate_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return correlate_tiles(table, key[1].as_py(), key[2].as_py())

    tile, other_tile = col("tile"), col("partner")
    return (
        salted_join(_assign_tiles(members, tile_size), series_df, "symbol")
        .withColumn("partner", explode(sequence(lit(1), "tiles")))
        .withColumns(
            {"tile_a": least(tile, other_tile), "tile_b": greatest(tile, other_tile)}
        )
        .groupBy("watchlist_id", "tile_a", "tile_b")
        .applyInArrow(correlate_group, CORRELATION_SCHEMA)
        .filter(col("days") >= min_days)
        .groupBy("symbol_a", "symbol_b")
        .agg(F.min("days").alias("days"), F.min("correlation").alias("correlation"))
    )


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Add each member's ``tile`` index and its watchlist's tile count, ``tiles``.

    Each watchlist comes from a single source row, which bounds the window partition size.
    """
    watchlist_window = Window.partitionBy("watchlist_id")
    numbered_df = members.select("watchlist_id", "symbol").withColumns(
        {
            "place": row_number().over(watchlist_window.orderBy("symbol")),
            "size": count("*").over(watchlist_window),
        }
    )
    return numbered_df.filter(col("size") > 1).select(
        "watchlist_id",
        "symbol",
        ceil(col("place") / tile_size).alias("tile"),
        ceil(col("size") / tile_size).alias("tiles"),
    )
