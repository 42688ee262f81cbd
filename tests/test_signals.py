"""Tests for moving averages, signals and labels."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.operators.bars import deduplicate_bars
from candlewick.operators.own_lengths import compute_crossover_per_setting
from candlewick.operators.signal_updates import compute_changed_signals
from candlewick.operators.signals import Lengths, ma_crossover
from candlewick.plans.maintenance import update_signals
from candlewick.schemas import INT, SIGNALS, STRING, build_schema
from tests.brute_force import signal_rows
from tests.helpers import (
    NAN,
    assert_same_rows,
    at,
    bar,
    make_df,
    jan,
    collect_sorted_rows,
    series,
)

# Closes that tie, differ only in the last digit, need rounding, or are excluded from averages.
PRECISION_EDGE_CASES = [
    0.1,
    0.2,
    0.3,
    5e-9,
    1.000000015,
    1.00000002,
    -1.000000015,
    9999999.999999995,
    0.0,
]
PRECISION_EDGE_CASES += [
    999999999999.99,
    -999999999999.99,
    123456789.12345679,
    1e12,
    None,
    NAN,
    -math.inf,
]


def test_crossover_handles_warm_up_tie_weekend_missing_close_and_last_bar(spark):
    closes = {2: 10, 3: 12, 4: 14, 5: 10, 8: 6, 9: 8, 10: 16, 11: NAN}
    bars_df = make_df(
        spark, [bar("AAA", jan(day), close) for day, close in closes.items()]
    )
    assert [
        row[1:] for row in collect_sorted_rows(ma_crossover(bars_df, Lengths(2, 3)))
    ] == [
        (jan(2), 10, 10, "SELL", "SELL", "ma_2_3_v1"),
        (jan(3), 11, 11, "SELL", "BUY", "ma_2_3_v1"),
        (jan(4), 13, 12, "BUY", "SELL", "ma_2_3_v1"),
        (jan(5), 12, 12, "SELL", "SELL", "ma_2_3_v1"),
        (jan(8), 8, 10, "SELL", "SELL", "ma_2_3_v1"),
        (jan(9), 7, 8, "SELL", "BUY", "ma_2_3_v1"),
        (jan(10), 12, 10, "BUY", "BUY", "ma_2_3_v1"),
        (jan(11), 16, 12, "BUY", "BUY", "ma_2_3_v1"),
    ]


def test_constant_prices_never_signal_buy(spark):
    bars = [
        row
        for close in [187.44, *PRECISION_EDGE_CASES]
        for row in series(str(close), [close] * 100)
    ]
    assert set(collect_sorted_rows(ma_crossover(make_df(spark, bars)), "signal")) == {
        ("SELL",)
    }


def test_crossover_detects_difference_below_double_precision(spark):
    bars = series("A", [999999999999.0, 0.0, 999999999999.0, 1e-8])
    *_, (_, _, fast_ma, slow_ma, signal, _, _) = collect_sorted_rows(
        ma_crossover(make_df(spark, bars), Lengths(2, 4))
    )
    assert fast_ma == slow_ma and signal == "BUY"


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True), st.integers(1, 6), st.integers(1, 9))
def test_signals_match_exact_arithmetic(spark, rng, fast, slow):
    histories = [
        rng.choices(rng.sample(PRECISION_EDGE_CASES, 3), k=rng.randint(1, 25))
        for _ in range(40)
    ]
    bars = [
        row for i, closes in enumerate(histories) for row in series(f"S{i}", closes)
    ]
    rng.shuffle(bars)
    signals_df = ma_crossover(make_df(spark, bars).repartition(3), Lengths(fast, slow))
    assert_same_rows(signals_df, signal_rows(bars, fast, slow))


def test_single_bar_symbol_is_labeled_only_when_enabled(spark):
    bars_df = make_df(spark, series("LONE", [1]) + series("PAIR", [1, 2]))
    assert (
        collect_sorted_rows(ma_crossover(bars_df), "next_day_signal") == [("SELL",)] * 3
    )
    labels = collect_sorted_rows(
        ma_crossover(bars_df, label_lone_row=False), "symbol", "next_day_signal"
    )
    assert labels == [("LONE", None), ("PAIR", "SELL"), ("PAIR", "SELL")]


def test_empty_input_returns_no_rows_with_expected_columns(spark):
    signals_df = ma_crossover(make_df(spark, []))
    assert signals_df.columns == SIGNALS.names[:-1]
    assert signals_df.isEmpty()


@pytest.mark.parametrize("length", [0, -1, 1_000_000, 2.5, "20", None, True])
def test_invalid_window_lengths_are_rejected(length):
    with pytest.raises(ValueError, match="from 1 to 999999"):
        Lengths(fast=length)
    with pytest.raises(ValueError, match="from 1 to 999999"):
        Lengths(slow=length)


def test_deduplication_keeps_latest_load_and_breaks_ties_by_value(spark):
    versions = [
        bar("A", jan(1), 9.0, load_ts=None),
        bar("A", jan(1), 1.0, load_ts=at(2)),
        bar("A", jan(2), 5.0, open=1.0),
        bar("A", jan(2), 2.0, open=NAN),
        bar("A", None, 7.0),
    ]
    deduplicated_df = deduplicate_bars(make_df(spark, versions), "close")
    assert collect_sorted_rows(deduplicated_df) == [
        ("A", jan(1), 1.0),
        ("A", jan(2), 2.0),
    ]


def test_crossover_handles_hundreds_of_settings_for_one_symbol(spark):
    rng = random.Random(5)
    bars = series("HOT", rng.choices(PRECISION_EDGE_CASES, k=25))
    length_pairs = [
        (fast, slow) for fast in range(1, 23) for slow in [*range(1, 22), 999_999]
    ]
    rows = [
        {"symbol": "HOT", "fast_len": fast, "slow_len": slow}
        for fast, slow in length_pairs
    ]
    settings_df = make_df(
        spark, rows, build_schema(symbol=STRING, fast_len=INT, slow_len=INT)
    )
    expected = [
        ("HOT", *pair, *row[1:5])
        for pair in length_pairs
        for row in signal_rows(bars, *pair)
    ]
    assert_same_rows(
        compute_crossover_per_setting(make_df(spark, bars), settings_df), expected
    )


@pytest.fixture(scope="module")
def correction():
    """Return price histories with gaps, a batch of inserts and updates, and the merged bars."""
    rng, before, batch = random.Random(8), {}, {}
    for symbol in map(str, range(40)):
        for day in rng.sample(range(-90, 30), rng.choice([0, 8, 90, 90])):
            before[symbol, day] = bar(
                symbol, jan(day), rng.choice([1.0, 2.0, 3.0, None])
            )
        for day in rng.sample(range(32), rng.randrange(3)):
            batch[symbol, day] = bar(symbol, jan(day), rng.choice([1.0, 9.0, None]))
    return list(before.values()), list(batch.values()), list((before | batch).values())


def test_changed_signals_match_diff_of_full_recomputations(spark, correction):
    before, batch, after = correction
    changes_df = compute_changed_signals(
        make_df(spark, before), make_df(spark, batch), Lengths(2, 4)
    )
    expected = set(signal_rows(after, 2, 4)) - set(signal_rows(before, 2, 4))
    assert_same_rows(changes_df.drop("change"), list(expected))


def test_incremental_update_matches_full_recomputation(spark, store, correction):
    before, batch, after = correction
    update_kwargs = {"now": at(40), "lengths": Lengths(4, 2)}
    for bars in (before, batch):
        progress = store.progress()
        loaded_df = make_df(spark, bars)
        store.prices.upsert(loaded_df)
        rewritten_count = update_signals(store, progress, loaded_df, **update_kwargs)
    assert_same_rows(store.signals.read().drop("load_ts"), signal_rows(after, 4, 2))
    assert rewritten_count < len(after) / 2
