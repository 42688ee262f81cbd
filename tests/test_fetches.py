"""Tests for pagination, feed failover and replaying a sequence of runs."""

import json
import random
from datetime import timedelta

import pytest

from candlewick.operators import fetches
from candlewick.operators.replay import replay_runs
from candlewick.schemas import DATE, FEED_ROUTES, PAYLOADS, STRING, build_schema
from tests.helpers import (
    ROUTES,
    at,
    make_csv_body,
    make_df,
    jan,
    make_response,
    collect_sorted_rows,
)

WINDOW_SCHEMA = build_schema(symbol=STRING, start_date=DATE, end_date=DATE)


def page(symbol, number, **overrides):
    body = json.dumps([[int(at(number + 1).timestamp()) * 1000, 1, 1, 1, 1, 1]])
    return make_response(
        symbol, "row_arrays", **{"body": body, "page": number, **overrides}
    )


def days(symbol, feed, *day_numbers, **overrides):
    return make_response(
        symbol, feed, make_csv_body(dict.fromkeys(day_numbers, 1)), **overrides
    )


def test_pagination_stops_at_first_failed_page(spark):
    # The truncated body is synthetic test data.
    middle_page_overrides = {
        "ERROR": {"status": 500},
        "CUT": {"body": "[[1,"},
        "EMPTY": {"body": "[]"},
    }
    middle_page_overrides["RETRY"] = {"status": None, "attempt": 2}
    middle_page_overrides["REQUEST"] = {"status": 500, "request_id": 7}
    responses = [
        response
        for symbol, overrides in middle_page_overrides.items()
        for response in (
            page(symbol, 0),
            page(symbol.lower(), 1, **overrides),
            page(symbol, 3),
        )
    ]
    assert collect_sorted_rows(
        fetches.concat_pages(make_df(spark, responses, PAYLOADS)), "symbol", "page"
    ) == [
        ("CUT", 0),
        ("EMPTY", 0),
        ("EMPTY", 3),
        ("ERROR", 0),
        ("REQUEST", 0),
        ("REQUEST", 3),
        ("RETRY", 0),
        ("RETRY", 3),
    ]


# Symbol -> (response factory, expected (date, feed, attempt) rows for the January 5-9 window).
FAILOVER_CASES = {
    "ONE BAR BEATS FIVE": (
        lambda s: [days(s, "csv", 5), days(s, "adjusted_csv", 5, 6, 7, 8, 9)],
        [(jan(5), "csv", 1)],
    ),
    "BARS OUTSIDE THE WINDOW LOSE": (
        lambda s: [days(s, "csv", 4, 10), days(s, "adjusted_csv", 9, 10)],
        [(jan(9), "adjusted_csv", 1)],
    ),
    "FIRST GOOD ATTEMPT WINS": (
        lambda s: [
            days(s, "adjusted_csv", *range(5, 4 + n), attempt=n) for n in (1, 2, 3)
        ],
        [(jan(5), "adjusted_csv", 2)],
    ),
    "BARS BEHIND A FAILED PAGE LOSE": (
        lambda s: [
            days(s, "csv", status=429),
            days(s, "csv", 5, page=1),
            days(s, "adjusted_csv", 6),
        ],
        [(jan(6), "adjusted_csv", 1)],
    ),
    "FETCHES ARE DECIDED APART": (
        lambda s: [days(s, "csv", 5, fetched_at=at(5)), days(s, "adjusted_csv", 6)],
        [(jan(5), "csv", 1), (jan(6), "adjusted_csv", 1)],
    ),
    "FEEDS OFF THE ROUTE NEVER WIN": (lambda s: [page(s, 5)], []),
}


@pytest.fixture(scope="module")
def supplied(spark):
    responses = [
        response
        for symbol, (factory, _) in FAILOVER_CASES.items()
        for response in factory(symbol)
    ]
    windows = [
        {"symbol": name, "start_date": jan(5), "end_date": jan(9)}
        for name in FAILOVER_CASES
    ]
    scheduled_df = fetches.get_scheduled_responses(
        make_df(spark, responses * 2, PAYLOADS), make_df(spark, windows, WINDOW_SCHEMA)
    )
    bars_df = fetches.apply_feed_failover(
        scheduled_df, make_df(spark, ROUTES, FEED_ROUTES)
    ).bars
    return collect_sorted_rows(bars_df, "symbol", "date", "feed", "attempt")


@pytest.mark.parametrize("symbol", FAILOVER_CASES)
def test_failover(supplied, symbol):
    assert [row[1:] for row in supplied if row[0] == symbol] == FAILOVER_CASES[symbol][
        1
    ]


def test_replay_matches_sequential_polling(spark):
    rng = random.Random(2)
    responses = []
    expected = []
    feed_attempts = [("csv", 1), ("adjusted_csv", 1), ("adjusted_csv", 2)]
    for symbol, poll_count in {"BUSY": 400, "STEADY": 120, "RARE": 6}.items():
        last_loaded_day = 0
        for minute in sorted(rng.sample(range(20 * 1440), poll_count)):
            fetched_at, loaded_rows = at(1) + timedelta(minutes=minute), []
            for rank, (feed, attempt) in enumerate(feed_attempts):
                steady_day = fetched_at.day // 5 * 5 - 2 + rank
                latest_day = (
                    steady_day
                    if symbol == "STEADY"
                    else fetched_at.day + rng.randint(-4, 1)
                )
                response_days = [latest_day - 2, latest_day]
                responses.append(
                    days(
                        symbol,
                        feed,
                        *response_days,
                        fetched_at=fetched_at,
                        attempt=attempt
                    )
                )
                new_days = [
                    day
                    for day in response_days
                    if last_loaded_day < day <= fetched_at.day
                ]
                loaded_rows = loaded_rows or [
                    (symbol, jan(day), fetched_at, feed) for day in new_days
                ]
            expected += loaded_rows
            last_loaded_day = loaded_rows[-1][1].day if loaded_rows else last_loaded_day

    start_dates = [
        {"symbol": name, "start_date": jan(1)} for name in ("BUSY", "STEADY", "RARE")
    ]
    replayed_df = replay_runs(
        make_df(spark, responses, PAYLOADS),
        make_df(spark, start_dates, WINDOW_SCHEMA).drop("end_date"),
        make_df(spark, ROUTES, FEED_ROUTES),
    )
    assert collect_sorted_rows(
        replayed_df, "symbol", "date", "fetched_at", "feed"
    ) == sorted(expected)
