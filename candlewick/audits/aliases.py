"""Detect instruments stored under multiple symbols by matching identical bars.

A self-join of all symbols that share a bar would be quadratic for a large group of duplicates.
The exact groups are instead computed in two steps:

1. Assign each shared bar a *hub*, the smallest symbol that has it. Counting bars per symbol and hub
   is linear, and is enough to connect a group of duplicates.
2. Any edge missed in step 1 connects two different groups, so only cross-group pairs are counted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    min_by,
    row_number,
    struct,
    unix_date,
)

from candlewick.audits.components import connected_components
from candlewick.frames import prepare_lookup, salted_join, skew_join
from candlewick.functions.conditions import all_of
from candlewick.functions.numbers import is_positive
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths, with_crossover
from candlewick.schemas import BAR_KEY, BAR_VALUES
from candlewick.scratch import checkpoint

_COMPARISON_COLUMNS = ("open", "high", "low", "close", "volume")


def alias_groups(bars: DataFrame, min_shared: int = 20) -> DataFrame:
    """Group symbols linked, directly or transitively, by at least ``min_shared`` identical bars."""
    shared_bars = checkpoint(_find_shared_bars(bars))
    hub_counts_df = shared_bars.groupBy("symbol", col("bar.hub").alias("other")).count()
    groups = connected_components(
        hub_counts_df.filter(col("count") >= min_shared).drop("count")
    )

    candidates = checkpoint(
        _find_cross_group_candidates(groups, shared_bars, min_shared)
    )
    if not candidates.isEmpty():
        groups = connected_components(
            groups.union(_confirmed(candidates, shared_bars, min_shared))
        )

    group_sizes_df = groups.groupBy("root").agg(count("*").alias("group_size"))
    return skew_join(groups, group_sizes_df, ["root"]).select(
        col("node").alias("symbol"), col("root").alias("group_symbol"), "group_size"
    )


def continuous_histories(
    bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS
) -> DataFrame:
    """Build one series per ``instrument``, with moving averages and signals spanning renames.

    An instrument's aliases are ranked by last bar date descending, then by symbol. The top-ranked
    alias is the canonical name. For each date, ``source_symbol`` is the highest-ranked alias that
    has a bar on that date.
    """
    bars = checkpoint(bars)
    rank = struct((-unix_date(F.max("date"))).alias("lateness"), "symbol").alias("rank")
    members_df = bars.groupBy("symbol").agg(rank).join(alias_groups(bars), "symbol")
    canonical_df = members_df.groupBy("group_symbol").agg(
        F.min("rank").symbol.alias("instrument")
    )
    alias_lookup = prepare_lookup(skew_join(members_df, canonical_df, ["group_symbol"]))

    source_df = bars.select(*BAR_KEY, col("symbol").alias("source_symbol"), *BAR_VALUES)
    preferred_bar = min_by(struct("source_symbol", *BAR_VALUES), "rank").alias("best")
    merged_df = (
        source_df.join(alias_lookup, "symbol")
        .groupBy("instrument", "date")
        .agg(preferred_bar)
    )
    unaliased_df = source_df.join(alias_lookup, "symbol", "anti")
    series_df = unaliased_df.union(merged_df.select("instrument", "date", "best.*"))
    return with_crossover(series_df, lengths).withColumnRenamed("symbol", "instrument")


def _find_shared_bars(bars: DataFrame) -> DataFrame:
    """Return one row per symbol and bar, for bars that appear under multiple symbols.

    ``bar`` identifies the bar by date and hub. ``holders`` is the number of symbols that share it.
    """
    match_keys = ["date", *_COMPARISON_COLUMNS]
    valid_df = bars.filter(
        all_of(*[is_positive(col(name)) for name in _COMPARISON_COLUMNS])
    )
    counts_df = valid_df.groupBy(*match_keys).agg(
        count("*").alias("holders"), F.min("symbol").alias("hub")
    )
    shared_df = skew_join(valid_df, counts_df.filter(col("holders") > 1), match_keys)
    return shared_df.select("symbol", struct("date", "hub").alias("bar"), "holders")


def _find_cross_group_candidates(
    groups: DataFrame, shared_bars: DataFrame, min_shared: int
) -> DataFrame:
    """Return candidate symbol pairs from different groups that may be aliases.

    Uses prefix filtering: matching symbols still share a bar after each drops its
    ``min_shared - 1`` most frequent bars, which removes placeholder bars. A cross-group pair always
    has a member outside the bar's largest group, so that group is never self-joined.
    """
    frequency_window = Window.partitionBy("symbol").orderBy(desc("holders"), "bar")
    rare_bars_df = (
        shared_bars.withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= min_shared)
        .join(groups.withColumnRenamed("node", "symbol"), "symbol", "left")
        .select("bar", "symbol", coalesce("root", "symbol").alias("root"))
    )
    group_counts_df = rare_bars_df.groupBy("bar", "root").count()
    largest_group_df = group_counts_df.groupBy("bar").agg(
        F.max(struct("count", "root")).root.alias("root")
    )
    other_groups_df = rare_bars_df.join(
        largest_group_df, ["bar", "root"], "left_anti"
    ).withColumnsRenamed({"symbol": "other", "root": "other_root"})
    pairs_df = salted_join(other_groups_df, rare_bars_df, "bar").filter(
        col("root") != col("other_root")
    )
    pair_cols = "symbol", "other"
    return (
        pairs_df.select(least(*pair_cols), greatest(*pair_cols))
        .toDF(*pair_cols)
        .distinct()
    )


def _confirmed(
    candidates: DataFrame, shared_bars: DataFrame, min_shared: int
) -> DataFrame:
    other_bars_df = shared_bars.select(col("symbol").alias("other"), "bar")
    matches_df = salted_join(candidates, shared_bars, "symbol").join(
        other_bars_df, ["other", "bar"]
    )
    match_counts_df = matches_df.groupBy("symbol", "other").count()
    return match_counts_df.filter(col("count") >= min_shared).drop("count")
