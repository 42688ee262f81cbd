"""Tests that skew-handling code paths match the standard or brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

from pyspark.sql.functions import lit, spark_partition_id

from candlewick import frames
from candlewick.analytics.portfolios import watchlist_correlations
from candlewick.audits import aliases
from candlewick.audits.components import connected_components
from candlewick.operators.bars import conform_bars
from candlewick.operators.queries import point_in_time_signals, stored_bars
from candlewick.operators.revisions import bar_revisions
from candlewick.operators.signal_updates import compute_pending_signals
from candlewick.operators.signals import DEFAULT_LENGTHS, batch_crossover
from candlewick.operators.watchlists import members
from candlewick.schemas import INT, STAGED_BARS, build_schema
from candlewick.session import setting
from candlewick.sources.snapshot import Snapshot
from candlewick.statements import build_statement
from tests.helpers import (
    NAN,
    NOW,
    assert_same_rows,
    at,
    bar,
    make_df,
    jan,
    collect_sorted_rows,
    run_sql,
    staged,
    write_tables,
)


def test_hot_bar_revisions_are_merged_across_slices(spark, tmp_path):
    rng = random.Random(4)
    closes = [1.0] * 8 + [2.0, None, NAN]
    bar_versions = [
        bar(
            symbol,
            jan(day),
            rng.choice(closes),
            load_ts=at(1, seconds=rng.randrange(3000)),
        )
        for symbol, day, count in [
            ("HOT", 1, 400),
            ("HOT", 2, 60),
            ("HOT", 3, 4),
            ("COLD", 1, 9),
        ]
        for _ in range(count)
    ]
    expected = run_sql(
        write_tables(tmp_path, stored_prices=bar_versions),
        build_statement("bar_revisions"),
    )
    assert_same_rows(
        bar_revisions(make_df(spark, bar_versions), busy_above=10), expected
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = Counter(collect_sorted_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_single_batch_with_many_symbols_is_spread_across_partitions(spark):
    rows = [staged(f"S{n}", jan(day), day) for n in range(100) for day in (1, 2)]
    batch_df = conform_bars(make_df(spark, rows, STAGED_BARS), "batch_id")
    assert largest_partition_share(batch_crossover(batch_df)) < 0.25


def test_frequently_reloaded_symbol_is_spread_across_partitions(spark, tmp_path):
    rows = [
        staged("HOT", jan(day), (day * load_day) % 17 + 1, load_ts=at(load_day))
        for load_day in range(100)
        for day in range(load_day % 3, load_day, 2)
    ]
    data_dir = write_tables(tmp_path, staged_bars=rows)
    signals_df = point_in_time_signals(spark, data_dir)
    assert largest_partition_share(signals_df) < 0.25
    assert_same_rows(
        signals_df, run_sql(data_dir, build_statement("point_in_time_signals"))
    )


def test_signal_computation_and_join_have_bounded_partition_sizes(
    spark, store, monkeypatch
):
    bars = [bar(f"S{n}", jan(day), day) for n in range(1000) for day in (1, 2)]
    store.prices.rewrite(make_df(spark, bars))
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    recompute_df = store.prices.read().withColumn("renew", lit(True))
    pending_df = compute_pending_signals(
        recompute_df, store.signals.read(), DEFAULT_LENGTHS, NOW
    )
    for df in (pending_df, store.bars_with_signals()):
        partition_sizes = Counter(collect_sorted_rows(df.select(spark_partition_id())))
        assert (
            partition_sizes.total() == len(bars)
            and max(partition_sizes.values()) <= 150
        )


def test_correlations_are_independent_of_tile_size(spark, awkward_folder):
    members_df = members(Snapshot(spark, awkward_folder).watchlists())
    tiled_df = watchlist_correlations(
        members_df, stored_bars(spark, awkward_folder), tile_size=2
    )
    assert_same_rows(
        tiled_df, run_sql(awkward_folder, build_statement("watchlist_correlations"))
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
        (500, 200),
    ]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=INT, b=INT)
    )
    expected = [(node, 0) for node in range(100)]
    expected += [(node, 200) for node in [*range(200, 300), 500]]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_alias_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(6)
    bars_by_symbol = {
        f"S{n:02}": {(day, rng.randrange(1, 5)) for day in rng.sample(range(14), 8)}
        for n in range(40)
    }
    groups = {symbol: {symbol} for symbol in bars_by_symbol}
    for a, b in combinations(bars_by_symbol, 2):
        if len(bars_by_symbol[a] & bars_by_symbol[b]) >= 4:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = [
        (symbol, min(group), len(group))
        for symbol, group in groups.items()
        if len(group) > 1
    ]

    bars = [
        bar(symbol, jan(day), close)
        for symbol, history in bars_by_symbol.items()
        for day, close in history
    ]
    assert len({group for _, group, _ in expected}) > 1
    assert (
        collect_sorted_rows(aliases.alias_groups(make_df(spark, bars), min_shared=4))
        == expected
    )


def test_duplicate_series_and_placeholder_bars_skip_pairwise_comparison(
    spark, monkeypatch
):
    duplicates = [
        bar(f"COPY{n:03}", jan(day), day) for n in range(200) for day in range(1, 31)
    ]
    unrelated = [
        bar(f"OWN{n:03}", jan(day), day) for n in range(200) for day in range(1, 20)
    ]
    monkeypatch.delattr(aliases, "_confirmed")
    groups_df = aliases.alias_groups(make_df(spark, duplicates + unrelated))
    assert (
        collect_sorted_rows(groups_df, "group_symbol", "group_size")
        == [("COPY000", 200)] * 200
    )
