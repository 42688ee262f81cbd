"""End-to-end query tests on small snapshots with hand-computed expected results."""

import math
import statistics
from datetime import date

import pytest

from candlewick.catalog import queries
from candlewick.operators.signals import Lengths
from candlewick.schemas import SIGNALS
from tests.helpers import (
    NAN,
    assert_same_rows,
    at,
    bar,
    make_csv_body,
    jan,
    make_response,
    series,
    staged,
    write_tables,
)

# With these lengths, the signal is BUY if and only if the close exceeds the previous close.
SHORT_MA_LENGTHS = Lengths(1, 2)
CURRENT, RETIRED = "ma_20_50_v1", "ma_9_30_v1"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, lengths=None, **tables):
        options = {"lengths": lengths} if lengths else {}
        return queries()[name](spark, write_tables(tmp_path, **tables), **options)

    return run_query


def signal(bar_date, signal_value="BUY", version=RETIRED, load_ts=at(1)):
    return dict(
        zip(SIGNALS.names, ("A", bar_date, 2, 1, signal_value, "BUY", version, load_ts))
    )


def make_watchlist_rows(symbols):
    return [{"watchlist_id": 1, "symbols": symbols}]


def test_batches_are_isolated_and_single_bar_has_null_label(run):
    bars = [
        *[staged("a", jan(1), 2), staged("A", jan(2), 1), staged("A", jan(2), 4)],
        *[
            staged("B", jan(3), 9),
            staged("A", jan(3), 6, batch_id=2),
            staged("A", None, 9),
        ],
    ]
    result = run("batch_crossover", SHORT_MA_LENGTHS, staged_bars=bars).drop(
        "model_version", "bar_load_ts"
    )
    expected = [
        (1, "A", jan(1), 2.0, 2.0, "SELL", "BUY"),
        (1, "A", jan(2), 4.0, 3.0, "BUY", "BUY"),
        (1, "B", jan(3), 9.0, 9.0, "SELL", None),
        (2, "A", jan(3), 6.0, 6.0, "SELL", None),
    ]
    assert_same_rows(result, expected)


def test_upsert_overwrites_signal_of_any_version_with_latest_loaded_batch(run):
    bars = [staged("A", jan(2), 5, load_ts=at(3)), staged("A", jan(2), 7, batch_id=2)]
    stored = [
        signal(jan(1)),
        signal(jan(1), "SELL", load_ts=at(0)),
        signal(jan(2), load_ts=at(9)),
    ]
    expected = [
        ("A", jan(1), 2.0, 1.0, "BUY", "BUY", RETIRED),
        ("A", jan(2), 5.0, 5.0, "SELL", None, CURRENT),
    ]
    assert_same_rows(
        run("upsert_signals", staged_bars=bars, stored_signals=stored), expected
    )


def test_merge_counts_distinguish_new_changed_stale_and_unchanged_bars(run):
    bars = [
        *[staged("a", jan(1), NAN, load_ts=at(5)), staged("A", jan(2), 9)],
        *[staged("A", jan(3), 9, load_ts=at(0)), staged("A", None, 1)],
        *[staged("A", jan(4), 4)] * 2,
    ]
    result = run(
        "merge_change_counts", staged_bars=bars, stored_prices=series("A", [NAN, 2, 3])
    )
    assert_same_rows(result, [("A", 6, 1, 2, 1, 1)])


def test_reverting_to_earlier_price_creates_new_version(run):
    loads = [
        staged("A", jan(1), close, load_ts=at(day))
        for day, close in enumerate([5, 6, 5], 2)
    ]
    result = run("bar_revisions", staged_bars=loads, stored_prices=series("A", [5]))
    expected = [(1, 5.0, at(1), at(3)), (2, 6.0, at(3), at(4)), (3, 5.0, at(4), None)]
    assert_same_rows(
        result.select("version", "close", "valid_from", "valid_to"), expected
    )


def test_signal_board_reports_signal_start_date_for_watchlist_symbols(run):
    bars = series("A", [3, 1, 2, 4]) + series("UNWATCHED", [1])
    result = run(
        "latest_signal_board",
        SHORT_MA_LENGTHS,
        stored_prices=bars,
        watchlists=make_watchlist_rows("a, B"),
    )
    assert_same_rows(
        result, [("A", jan(4), 4.0, 4.0, 3.0, "BUY", jan(3), 6), ("B", *[None] * 7)]
    )


def test_post_crossover_growth_horizon_is_measured_in_bars(run):
    bars = series("A", [1, 2, 3, 4, 5, 6]) + series("A", [8, 7], start=20)
    expected = [("A", jan(2), "BUY", 4.0, None), ("A", jan(21), "SELL", None, None)]
    assert_same_rows(
        run("crossover_events", SHORT_MA_LENGTHS, stored_prices=bars), expected
    )


def test_accuracy_groups_by_prediction_year_and_treats_flat_price_as_not_up(run):
    bars = series("A", [1, 2, 3, 3, 2, None], start=0)
    expected = [("A", 2023, 0, 0, 1, 0, 0.0, 0), ("A", 2024, 1, 1, 0, 1, 2 / 3, 2)]
    assert_same_rows(
        run("prediction_accuracy", SHORT_MA_LENGTHS, stored_prices=bars), expected
    )


def test_stock_split_produces_signal_conflict_and_split_event(run):
    bars = [bar("A", jan(1), 10, adj_close=5), bar("A", jan(3), 6), bar("A", jan(4), 7)]
    conflicts = run("adjusted_signal_conflicts", SHORT_MA_LENGTHS, stored_prices=bars)
    assert_same_rows(conflicts, [("A", jan(3), 6.0, 6.0, "SELL", "BUY")])
    splits = run("split_events", stored_prices=[*bars, bar("A", jan(2), 0)])
    assert_same_rows(splits, [("A", jan(3), jan(1), 2.0)])


def test_walk_forward_selects_lengths_from_prior_years(run):
    # In a steady uptrend, a moving average pair signals BUY once the bar count exceeds its fast length.
    bars = series("UP", range(1, 26), start=-9) + series("FLAT", [5] * 4, start=-1)
    expected = [("UP", 2024, 5, 20, 15, 15, 4), ("FLAT", 2024, 5, 20, 2, 2, 2)]
    assert_same_rows(run("walk_forward_lengths", stored_prices=bars), expected)


def test_market_breadth_keeps_running_total_without_forward_filling_symbols(run):
    bars = [*series("A", [1, 2, 1]), bar("B", jan(1), 5), bar("B", jan(3), 4)]
    expected = [
        (jan(1), 2, 0, 0, 0, 0, 0, 0),
        (jan(2), 1, 1, 1, 0, 1, 0, 1),
        (jan(3), 2, 0, 0, 1, 0, 2, -1),
    ]
    assert_same_rows(
        run("market_breadth", SHORT_MA_LENGTHS, stored_prices=bars), expected
    )


def test_volatility_requires_two_returns_and_skips_invalid_prices(run):
    result = run("returns_and_volatility", stored_prices=series("A", [4, 8, 4, 0, 4]))
    stddev = 1.5 / math.sqrt(2)
    values = [(None, None), (1.0, None), (-0.5, stddev), (None, stddev), (None, stddev)]
    assert_same_rows(
        result, [("A", jan(day), *metrics) for day, metrics in enumerate(values, 1)]
    )


def test_closes_are_forward_filled_over_gaps_and_invalid_bars(run):
    bars = series("A", [None, 2, NAN]) + series("A", [5, 0], start=5)
    expected = [
        ("A", jan(2), 2.0, jan(2), False),
        *[("A", jan(day), 2.0, jan(2), True) for day in (3, 4)],
        ("A", jan(5), 5.0, jan(5), False),
    ]
    assert_same_rows(run("calendar_aligned_closes", stored_prices=bars), expected)


def test_quality_audit_counts_raw_row_under_every_failed_check(run):
    bars = [
        *[bar("A", jan(1), 5, high=4)] * 2,
        bar("A", None, 5, volume=None),
        bar("A", jan(2), 5, open=NAN, low=0, high=1, volume=-1),
    ]
    assert_same_rows(
        run("bar_quality_audit", stored_prices=bars), [("A", 4, 1, 1, 1, 1, 2, 2)]
    )


def test_drift_audit_uses_lengths_from_each_signals_model_version(run):
    signals = [
        signal(jan(1), version="ma_0_2_v1"),
        signal(jan(2), version="ma_1_2_v1"),
        signal(jan(3), version="ma_2_1_v1"),
        signal(jan(4), None),
        signal(jan(9)),
    ]
    bars = series("A", [1, 2, 3, 4])
    result = run("signal_drift_audit", stored_signals=signals, stored_prices=bars)
    assert_same_rows(result, [("A", 5, 1, 1, 2, 1)])


def test_late_bar_report_is_limited_to_stored_date_range(run):
    responses = [
        make_response("a", "csv", make_csv_body({0: 9, 1: 1, 2: 7, 3: 8, 4: 9})),
        make_response(
            "A", "adjusted_csv", make_csv_body({3: 4}), fetched_at=at(10, 22)
        ),
        make_response(
            "A", "csv", make_csv_body({1: 5}), fetched_at=at(10, 23), request_id=1
        ),
    ]
    bars = [bar("A", jan(1), 1), bar("A", jan(3), 3)]
    expected = [
        ("A", jan(2), "missing", "csv", 7.0, None),
        ("A", jan(3), "corrected", "adjusted_csv", 4.0, 3.0),
    ]
    assert_same_rows(
        run("late_bar_report", payloads=responses, stored_prices=bars), expected
    )


def test_feed_scorecard_and_disagreement_metrics(run):
    responses = [
        *[make_response("A", "csv", make_csv_body({1: 2, 2: 2}))] * 2,
        make_response("A", "adjusted_csv", make_csv_body({1: 2, 2: 3, 3: 3})),
        make_response("B", "csv", None, status=500),
        make_response("B", "adjusted_csv", make_csv_body({1: 1})),
        make_response("UNWATCHED", "csv", make_csv_body({1: 1})),
    ]
    fetch_date = date(2024, 1, 10)
    scores = [
        ("csv", fetch_date, 3, 2, 3, 2, 3, 1),
        ("adjusted_csv", fetch_date, 2, 2, 2, 2, 4, 1),
    ]
    assert_same_rows(
        run(
            "feed_scorecard", payloads=responses, watchlists=make_watchlist_rows("A,B")
        ),
        scores,
    )
    disagreements = [("A", "adjusted_csv", "csv", 2, 1, 1.25, 1.5)]
    assert_same_rows(run("feed_disagreement", payloads=responses), disagreements)


def test_regression_recovers_known_coefficients(run):
    closes = [1e6]
    for _ in range(30):
        ma_gap = closes[-1] / statistics.fmean(closes[-2:]) - 1
        closes.append(closes[-1] * math.exp(0.1 - 1.9 * ma_gap))
    bars = (
        series("RULE", closes) + series("SHORT", closes[:30]) + series("FLAT", [5] * 31)
    )
    expected = [("RULE", 30, -1.9, 0.1), ("FLAT", 30, None, None)]
    assert_same_rows(
        run("next_return_regression", SHORT_MA_LENGTHS, stored_prices=bars), expected
    )


def test_indicators_are_seeded_with_simple_averages(run):
    # Seven gains of 2 alternating with seven losses of 1, then a gain of 8 and four flat days.
    closes = [10 + n // 2 + 2 * (n % 2) for n in range(15)] + [25] * 5
    result = run(
        "technical_indicators", stored_prices=series("A", [0, *closes], start=0)
    )
    middle_band = statistics.fmean(closes)
    band_offset = 2 * statistics.pstdev(closes)
    smoothed_rsi = 100 * 1.5 / (1.5 + 6.5 / 14)
    expected = [
        ("A", jan(14), None, None, None, None),
        ("A", jan(15), 100 * 1 / 1.5, 1.5, None, None),
        ("A", jan(16), smoothed_rsi, 27.5 / 14, None, None),
        (
            "A",
            jan(20),
            smoothed_rsi,
            27.5 / 14 * (13 / 14) ** 4,
            middle_band - band_offset,
            middle_band + band_offset,
        ),
    ]
    assert_same_rows(
        result.filter(result.date.isin([row[1] for row in expected])), expected
    )


def test_moving_averages_continue_across_symbol_rename(run):
    bars = series("OLD", [*range(1, 26), 99]) + series("NEW", range(5, 28), start=5)
    result = run("continuous_histories", stored_prices=[*bars, bar("ALONE", jan(1), 3)])
    expected = [
        ("NEW", jan(n), "OLD" if n < 5 else "NEW", (n + 1) / 2) for n in range(1, 28)
    ]
    actual = result.select("instrument", "date", "source_symbol", "slow_ma")
    assert_same_rows(actual, [*expected, ("ALONE", jan(1), "ALONE", 3.0)])
