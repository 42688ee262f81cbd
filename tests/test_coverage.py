"""Test watchlists, fetch windows and download pagination."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from candlewick.operators import queries
from candlewick.operators.coverage import split_into_pages
from candlewick.schemas import WATCHLISTS
from tests.helpers import bar, jan, collect_sorted_rows, write_parquet, write_tables

WATCHLIST_ROWS = [
    {"watchlist_id": 1, "symbols": " aaa, ,BBB,AAA"},
    {
        "watchlist_id": 2,
        "symbols": "AAA,ccc,btc-usd",
        "fast_len": "0",
        "slow_len": " 050 ",
    },
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    prices = [bar("AAA", jan(5), None), bar("BBB", jan(10), 1), bar("CCC", None, 1)]
    return write_tables(
        tmp_path_factory.mktemp("coverage"),
        watchlists=WATCHLIST_ROWS,
        stored_prices=prices,
    )


def test_universe_ignores_case_blanks_and_duplicates(spark, folder):
    universe = collect_sorted_rows(queries.symbol_universe(spark, folder))
    assert universe == [("AAA", 2), ("BBB", 1), ("BTC-USD", 1), ("CCC", 1)]


def test_invalid_watchlist_is_logged_and_skipped(spark, folder, caplog):
    signals_df = queries.watchlist_signals(spark, folder)
    assert collect_sorted_rows(signals_df, "watchlist_id", "symbol") == [
        (1, "AAA"),
        (1, "BBB"),
    ]
    assert "1 watch lists have invalid lengths" in caplog.text


def test_windows_start_after_last_stored_date(spark, folder):
    assert collect_sorted_rows(queries.fetch_windows(spark, folder, jan(10))) == [
        ("AAA", jan(6), jan(10)),
        ("BTC-USD", date(2017, 1, 1), jan(10)),
        ("CCC", date(2015, 1, 1), jan(10)),
    ]


def test_start_and_end_override_window_bounds(spark, folder):
    both_overrides_df = queries.fetch_windows(
        spark, folder, jan(10), start=jan(2), end=jan(2)
    )
    assert (
        collect_sorted_rows(both_overrides_df, "start_date", "end_date")
        == [(jan(2), jan(2))] * 4
    )
    early_end_df = queries.fetch_windows(spark, folder, jan(10), end=date(2016, 1, 1))
    assert collect_sorted_rows(early_end_df, "symbol") == [("CCC",)]


def test_pages_cover_each_day_once(spark, folder):
    pages_df = (
        queries.page_ranges(spark, folder, jan(10))
        .filter("symbol = 'BTC-USD'")
        .drop("symbol")
    )
    assert collect_sorted_rows(pages_df) == [
        (0, date(2017, 1, 1), date(2019, 9, 27), 1483228800000, 1569542400000),
        (1, date(2019, 9, 28), date(2022, 6, 23), 1569628800000, 1655942400000),
        (2, date(2022, 6, 24), jan(10), 1656028800000, 1704844800000),
    ]


def test_rejects_zero_page_size(spark, folder):
    with pytest.raises(ValueError, match="at least one bar"):
        split_into_pages(queries.fetch_windows(spark, folder), size=0)


def test_missing_price_table_returns_null_dates(spark, tmp_path):
    write_parquet(tmp_path / "watchlists.parquet", WATCHLIST_ROWS[:1], WATCHLISTS)
    freshness = collect_sorted_rows(queries.last_loaded_date(spark, str(tmp_path)))
    assert freshness == [("AAA", True, None, None), ("BBB", True, None, None)]


def test_unreadable_price_table_raises(spark, tmp_path):
    write_parquet(tmp_path / "watchlists.parquet", WATCHLIST_ROWS, WATCHLISTS)
    # Simulate a corrupt Parquet file.
    (tmp_path / "stored_prices.parquet").write_text("not a table")
    with pytest.raises(Exception, match="stored_prices"):
        queries.last_loaded_date(spark, str(tmp_path)).collect()


def test_missing_snapshot_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.ma_crossover(spark, str(tmp_path / "mistyped"))
