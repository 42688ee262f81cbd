"""Tests for reading and decoding feed responses. All bodies, even corrupted ones, are synthetic."""

import json
import random
from dataclasses import replace

import pytest

from candlewick.schemas import BAR_VALUES, PAYLOADS
from candlewick.sources import queries
from candlewick.sources.decoding import decode_feeds, is_bar, find_malformed_records
from candlewick.sources.formats import FORMATS
from candlewick.sources.payloads import read_payloads
from tests.awkward import MAP_FEEDS
from tests.helpers import (
    NAN,
    assert_same_rows,
    at,
    make_df,
    jan,
    make_response,
    collect_sorted_rows,
    write_parquet,
)

COIN_SERIES, COIN_FIELDS = MAP_FEEDS["crypto_map"]
EQUITY_SERIES, EQUITY_FIELDS = MAP_FEEDS["equity_map"]
CANDLES = {"s": "ok", "t": [1704153600], "o": [10], "h": [12], "l": [9], "c": [11]}

# Case name -> (feed, body, expected rows as (date, open, high, low, close, adj_close, volume)).
CASES = {
    "a bad number in CSV becomes null": (
        "csv",
        "Date,Open,High,Low,Close,Volume\n2024-01-03,11,13,10,12,n/a\n2024-01-02,10,12,9,11,1000",
        [
            (jan(2), 10.0, 12.0, 9.0, 11.0, 11.0, 1000),
            (jan(3), 11.0, 13.0, 10.0, 12.0, 12.0, None),
        ],
    ),
    "CSV columns are found by their first name": (
        "csv",
        "Close,Volume,Date,Open,High,Low,Close\r\n11,2.5,2024-01-02, 10 ,NaN,9,99\r\n\r\n7,1\r\n",
        [(jan(2), 10.0, NAN, 9.0, 11.0, 11.0, 2)],
    ),
    "a short CSV line stays": (
        "csv",
        "Date,Open,High,Low,Close,Volume\n2024-01-02,10",
        [(jan(2), 10.0, None, None, None, None, None)],
    ),
    "CSV without a column gives nothing": (
        "csv",
        "Date,Open,High,Low,Close\n2024-01-02,10,12,9,11",
        [],
    ),
    "further header lines drop out": (
        "adjusted_csv",
        "Price,Adj Close,Close,High,Low,Open,Volume\nTicker,A,A,A,A,A,A\nDate,,,,,,\n"
        "2024-01-02,10.5,11,12,9,10,1000",
        [(jan(2), 10.0, 12.0, 9.0, 11.0, 10.5, 1000)],
    ),
    "candles may lack volumes": (
        "column_arrays",
        json.dumps(CANDLES),
        [(jan(2), 10.0, 12.0, 9.0, 11.0, 11.0, None)],
    ),
    "a quoted candle price is no number": (
        "column_arrays",
        json.dumps(CANDLES | {"o": ["10"], "v": [3.5]}),
        [(jan(2), None, 12.0, 9.0, 11.0, 11.0, 4)],
    ),
    "candles need the status ok": (
        "column_arrays",
        json.dumps(CANDLES | {"s": "no_data"}),
        [],
    ),
    "candle arrays need one length": (
        "column_arrays",
        json.dumps(CANDLES | {"v": []}),
        [],
    ),
    "an absent field is zero but a null drops its entry": (
        "crypto_map",
        json.dumps(
            {
                COIN_SERIES: {
                    "2024-01-02": dict(zip(COIN_FIELDS, ["10", "12", 9, "11", "2.5"])),
                    "2024-01-03": {"4a. close (USD)": "12"},
                    "2024-01-04": {"4a. close (USD)": None},
                    "2024-01-05": "{}",
                }
            }
        ),
        [
            (jan(2), 10.0, 12.0, 9.0, 11.0, 11.0, 2),
            (jan(3), 0.0, 0.0, 0.0, 12.0, 12.0, 0),
        ],
    ),
    "the last of repeated keys counts": (
        "equity_map",
        '{"Time Series (Daily)": {"2024-01-02": {"4. close": 1}, "2024-01-03": {"4. close": 1},'
        ' "2024-01-02": {"4. close": "junk", "4. close": 2}, "2024-01-03": null}}',
        [(jan(2), 0.0, 0.0, 0.0, 2.0, 2.0, 0)],
    ),
    "a series inside an array gives nothing": (
        "equity_map",
        json.dumps([{EQUITY_SERIES: {"2024-01-02": {}}}]),
        [],
    ),
    "bad elements are dropped one by one": (
        "row_arrays",
        '[[1704153600000, "10", "12", "9", "11", "3.5", {}], [1704240000000, "11"], null,'
        ' [1704326400000, "1,2", 1, 1, 1, 1], [1704326400000.0, 1, 1, 1, 1, 1]]',
        [(jan(2), 10.0, 12.0, 9.0, 11.0, 11.0, 4)],
    ),
    "text after the document spoils it": (
        "row_arrays",
        "[[0, 1, 1, 1, 1, 1]] <html>",
        [],
    ),
}


def decode_bars(spark, responses, formats=FORMATS):
    decoded_df = decode_feeds(make_df(spark, responses, PAYLOADS), formats).filter(
        is_bar()
    )
    return collect_sorted_rows(decoded_df, "symbol", "date", *BAR_VALUES)


@pytest.fixture(scope="module")
def decoded_cases(spark):
    return decode_bars(
        spark,
        [make_response(name, feed, body) for name, (feed, body, _) in CASES.items()],
    )


@pytest.mark.parametrize("name", CASES)
def test_decodes_response_body(decoded_cases, name):
    assert_same_rows(
        [row[1:] for row in decoded_cases if row[0] == name.upper()], CASES[name][2]
    )


def test_long_history_round_trips_in_every_format(spark):
    rng = random.Random(3)
    bars = {
        at(-day): [*(round(rng.uniform(0, 1e4), rng.randrange(9)) for _ in "ohlc"), day]
        for day in range(3000)
    }
    adjusted_bars = {ts: [*values[:4], *values[3:]] for ts, values in bars.items()}
    lines = [
        ",".join(map(str, [ts.date(), *values])) for ts, values in adjusted_bars.items()
    ]
    csv_body = "\n".join(["Date,Open,High,Low,Close,Adj Close,Volume", *lines])
    epoch_seconds = [int(ts.timestamp()) for ts in bars]

    def index_by_date(rows, fields):
        return {
            str(ts.date()): dict(zip(fields, values)) for ts, values in rows.items()
        }

    documents = {
        "column_arrays": {
            "s": "ok",
            "t": epoch_seconds,
            **dict(zip("ohlcv", zip(*bars.values()))),
        },
        "crypto_map": {COIN_SERIES: index_by_date(bars, COIN_FIELDS)},
        "equity_map": {EQUITY_SERIES: index_by_date(adjusted_bars, EQUITY_FIELDS)},
        "row_arrays": [
            [seconds * 1000, *map(str, row)]
            for seconds, row in zip(epoch_seconds, bars.values())
        ],
    }
    bodies = {
        feed: json.dumps(documents[feed]) if feed in documents else csv_body
        for feed in FORMATS
    }

    decoded = decode_bars(
        spark, [make_response(feed, feed, body) for feed, body in bodies.items()]
    )
    assert decoded == sorted(
        (feed.upper(), ts.date(), *row)
        for feed in FORMATS
        for ts, row in adjusted_bars.items()
    )


def test_drops_records_with_missing_fields_when_format_has_no_default(spark):
    series = {
        "2024-01-02": dict.fromkeys(COIN_FIELDS, 1),
        "2024-01-03": {"4. close": 1},
    }
    strict_formats = {"crypto_map": replace(FORMATS["crypto_map"], absent=None)}
    bars = decode_bars(
        spark,
        [make_response("A", "crypto_map", json.dumps({COIN_SERIES: series}))],
        strict_formats,
    )
    assert [row[1] for row in bars] == [jan(2)]


def test_quarantine_reports_first_error_per_record(spark):
    elements = [
        [0, 1, 1, 1, 1, 1],
        "[0,1,1,1,1,1]",
        ["x"],
        ["x", None, 1, 1, 1, 1],
        [0] + [""] * 5,
    ]
    response = make_response("A", "row_arrays", json.dumps(elements))
    payloads_df = make_df(
        spark,
        [response, response, make_response("A", "row_arrays", "[[1], ")],
        PAYLOADS,
    )
    malformed = collect_sorted_rows(
        find_malformed_records(payloads_df), "record_key", "reason", "record"
    )
    assert [(key, reason, json.loads(text)) for key, reason, text in malformed] == [
        ("1", "shape", elements[1]),
        ("2", "shape", elements[2]),
        ("3", "date", elements[3]),
        ("4", "number", elements[4]),
    ]


def test_parquet_and_json_lines_yield_same_responses(spark, tmp_path):
    valid = make_response(
        "é", "unknown", "a\r\nü ", fetched_at=at(3, microseconds=123_456)
    )
    failed = [
        make_response("A", "csv", "x", status=None),
        make_response("A", "csv", None),
    ]
    responses = [valid, valid, make_response("A", "csv", ""), *failed]
    parquet_path = tmp_path / "a" / "payloads.parquet"
    jsonl_path = tmp_path / "payloads.jsonl"
    write_parquet(parquet_path, responses, PAYLOADS)
    jsonl_path.write_text("\n".join(json.dumps(row, default=str) for row in responses))

    assert_same_rows(
        read_payloads(spark, str(jsonl_path), "json"),
        read_payloads(spark, str(parquet_path)),
    )
    for path in (parquet_path, jsonl_path):
        scanned_df = queries.scan_payloads(spark, str(path.parent))
        assert collect_sorted_rows(
            scanned_df, "symbol", "fetched_at", "body_bytes"
        ) == [("É", valid["fetched_at"], 6)]


def test_rejects_unsupported_landing_format(spark):
    with pytest.raises(ValueError, match="parquet or json"):
        read_payloads(spark, "anywhere", "csv")
