"""Tests for reports and audits using small inputs with hand-computed results."""

from candlewick.analytics import backtests, market, portfolios, prices, regimes
from candlewick.audits import histories
from candlewick.operators.point_in_time import point_in_time_signals
from candlewick.operators.signals import Lengths
from candlewick.operators.watchlists import members
from candlewick.schemas import WATCHLISTS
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

# With these window lengths, the signal is BUY if and only if the close exceeds the previous close.
SHORT_MA_LENGTHS = Lengths(1, 2)


def build_watchlist_members(spark, symbols):
    return members(
        make_df(spark, [{"watchlist_id": 1, "symbols": symbols}], WATCHLISTS)
    )


def test_backtest_accrues_returns_only_after_buy_signals(spark):
    bars_df = make_df(spark, series("A", [10, 20, 60, 30, 15, 30]))
    assert_same_rows(
        backtests.crossover_backtest(bars_df, SHORT_MA_LENGTHS),
        [("A", 6, 2, 2, 1.5, 3.0)],
    )
    assert_same_rows(
        backtests.window_length_sweep(bars_df, [SHORT_MA_LENGTHS]),
        [("A", 1, 2, 3, 3, 1.5)],
    )
    assert collect_sorted_rows(
        regimes.signal_regimes(bars_df, SHORT_MA_LENGTHS),
        "start_date",
        "bars",
        "growth",
    ) == [
        (jan(1), 1, 2.0),
        (jan(2), 2, 1.5),
        (jan(4), 2, 1.0),
        (jan(6), 1, None),
    ]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    bars = (
        series("A", [8, 8, 4, NAN, 8, 4])
        + series("UP", [1, 2])
        + series("DOWN", [4, 0, 1])
    )
    assert collect_sorted_rows(prices.max_drawdown(make_df(spark, bars))) == [
        ("A", 0.5, jan(1), jan(3), jan(5)),
        ("DOWN", 0.75, jan(1), jan(3), None),
        ("UP", 0.0, jan(1), jan(1), None),
    ]


def test_52_week_high_expires_after_364_days_for_any_start_date(spark):
    close_by_offset = {0: 9, 364: 5, 365: 6}
    bars = [
        bar(str(start), jan(start + offset), close)
        for start in range(364)
        for offset, close in close_by_offset.items()
    ]
    ranges = collect_sorted_rows(
        prices.yearly_range(make_df(spark, bars)), "close", "high_52w", "new_high"
    )
    assert set(ranges) == {(9, 9, False), (5, 9, False), (6, 6, True)}


def test_period_bars_skip_invalid_prices_and_return_null_on_volume_overflow(spark):
    week_bars = [
        bar("A", jan(day), close, volume=2**62)
        for day, close in {1: 0, 2: 5, 7: 3}.items()
    ]
    candles_df = prices.period_bars(make_df(spark, [*week_bars, bar("A", jan(8), NAN)]))
    assert collect_sorted_rows(
        candles_df.filter("period = 'week'").drop("symbol", "period")
    ) == [
        (jan(1), 5, 5, 3, 3, None, 3),
        (jan(8), None, None, None, None, 100, 1),
    ]


def test_top_movers_breaks_ties_by_symbol(spark):
    final_closes = {"C": 2, "B": 2, "A": 1.5, "FLAT": 1, "D": 0.5}
    bars_df = make_df(
        spark,
        [
            row
            for symbol, close in final_closes.items()
            for row in series(symbol, [1, close])
        ],
    )
    ranked = collect_sorted_rows(
        market.top_movers(bars_df, places=2), "side", "place", "symbol"
    )
    assert ranked == [("gain", 1, "B"), ("gain", 2, "C"), ("loss", 1, "D")]


def test_portfolio_averages_only_members_with_a_daily_return(spark):
    bars_df = make_df(spark, series("A", [1, 2, 6]) + series("B", [4, 4]))
    performance_df = portfolios.watchlist_performance(
        build_watchlist_members(spark, "a,A,b,c"), bars_df, SHORT_MA_LENGTHS
    )
    assert collect_sorted_rows(performance_df) == [(1, jan(1), 2, 1.5 * 3, 1.0 * 3)]


def test_correlation_is_null_for_constant_returns(spark):
    bars = (
        series("A", [1, 2, 2, 4])
        + series("B", [4, 2, 2, 1])
        + series("STEADY", [1, 3, 9, 27])
    )
    correlations_df = portfolios.watchlist_correlations(
        build_watchlist_members(spark, "A,B,STEADY"), make_df(spark, bars), 3
    )
    expected = [("A", "B", 3, -1.0), ("A", "STEADY", 3, None), ("B", "STEADY", 3, None)]
    assert_same_rows(correlations_df, expected)


def test_inferred_non_trading_day_is_a_gap_only_for_crypto(spark):
    days_by_symbol = {
        "A": [1, 2, 4, 5],
        "B": [1, 2, 4, 5],
        "C": [1, 5],
        "LATE": [5],
        "X-USD": [1, 2, 4],
    }
    bars_df = make_df(
        spark,
        [
            bar(symbol, jan(day), 1)
            for symbol, days in days_by_symbol.items()
            for day in days
        ],
    )
    expected = [("C", jan(2), jan(4), 2), ("X-USD", jan(3), jan(3), 1)]
    assert collect_sorted_rows(histories.history_gaps(bars_df)) == expected


def test_nearby_findings_are_merged_into_one_backfill(spark):
    bars_by_day = {
        day: bar("X-USD", jan(day), 10, load_ts=at(40))
        for day in range(1, 31)
        if day != 3
    }
    bars_by_day[10]["close"] = 41
    bars_by_day[18]["load_ts"] = at(18, 23)
    assert collect_sorted_rows(
        histories.suggested_backfills(make_df(spark, bars_by_day.values()))
    ) == [
        ("X-USD", jan(3), jan(10), 2, "gap,spike"),
        ("X-USD", jan(18), jan(18), 1, "unfinished"),
    ]


def test_point_in_time_signals_apply_corrections_from_their_load_date(spark):
    stored_df = make_df(spark, [bar("A", jan(1), 10, load_ts=at(1))])
    loads = [(3, 12, at(3)), (3, 8, at(5)), (2, 4, at(7)), (1, 99, at(9))]
    batches_df = make_df(
        spark,
        [bar("A", jan(day), close, load_ts=load_ts) for day, close, load_ts in loads],
    )
    signals_df = point_in_time_signals(stored_df, batches_df, SHORT_MA_LENGTHS)
    assert collect_sorted_rows(signals_df, "known_on", "slow_ma", "signal") == [
        (jan(3), 11, "BUY"),
        (jan(5), 9, "SELL"),
        (jan(7), 6, "BUY"),
        (jan(9), 6, "BUY"),
    ]
