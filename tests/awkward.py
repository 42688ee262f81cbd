"""Generate a random snapshot with many ties, nulls, duplicates and malformed response bodies.

All data, including the deliberately corrupted text, is synthetic test data.
"""

import json
import math
import random
from datetime import date, timedelta

from candlewick.schemas import PRICE_COLUMNS
from tests.helpers import NAN, ROUTES, at, jan, write_tables

STORED = ["BTC-USD", "AAA", "A-B", "A_B", "CCC.Q", "ETH-USD", "FLAT", "ÖÑÉ", "X/Y Z%"]
WATCHED_SYMBOLS = [*STORED[:-1], "NEW", "DOWN"]

EDGE_CASE_PRICES = [
    None,
    NAN,
    math.inf,
    -math.inf,
    0.0,
    -3.5,
    1e12,
    1.000000015,
    987654321.125,
]
RAW_VOLUMES = [
    None,
    "",
    "0.5",
    "1.5",
    "-2.5",
    "12e2",
    " 7 ",
    "n/a",
    "NaN",
    "1e30",
    "1,250",
    "1d",
]
EDGE_CASE_CELLS = [
    "",
    "abc",
    " 7 ",
    "NaN",
    "-Infinity",
    "1e2",
    ".5",
    "5.",
    "1d",
    "0x10",
    "inf",
    "1_0",
]
EDGE_CASE_JSON_VALUES = [None, True, [], {}, [1], 2.5, 7, *EDGE_CASE_CELLS]
EDGE_CASE_DATES = [
    "2024-02-30",
    "2024-1-5",
    " 2024-01-05",
    "0000-01-01",
    "soon",
    "",
    'a"b',
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>busy</html>",
    '{"note": "quota"}',
    "[]",
    "null",
    '"[1]"',
]

MAP_FEEDS = {
    "crypto_map": (
        "Time Series (Digital Currency Daily)",
        [
            "1a. open (USD)",
            "2a. high (USD)",
            "3a. low (USD)",
            "4a. close (USD)",
            "5. volume",
        ],
    ),
    "equity_map": (
        "Time Series (Daily)",
        ["1. open", "2. high", "3. low", "4. close", "5. adjusted close", "6. volume"],
    ),
}
FEEDS = ["csv", "adjusted_csv", "column_arrays", "row_arrays", *MAP_FEEDS, "trial"]


def write_snapshot(folder, seed):
    rng = random.Random(seed)
    prices = _generate_stored_prices(rng)
    requests = _requests(rng)
    return write_tables(
        folder,
        stored_prices=_with_duplicates(rng, prices),
        stored_signals=_with_duplicates(rng, _generate_stored_signals(rng, prices)),
        staged_bars=_with_duplicates(rng, _generate_staged_bars(rng, prices)),
        payloads=_with_duplicates(rng, _generate_payloads(rng, requests)),
        watchlists=_generate_watchlists(rng),
        backfill_requests=requests,
        feed_routes=[
            *ROUTES,
            {
                "asset_class": "equity",
                "feed": "column_arrays",
                "priority": 2,
                "enabled": True,
            },
            {"asset_class": "equity", "feed": "trial", "priority": 0, "enabled": True},
        ],
    )


def _maybe_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _corrupt_row(rng, row, probability):
    prices = {
        name: _maybe_edge_case(rng, probability, EDGE_CASE_PRICES, row[name])
        for name in PRICE_COLUMNS
    }
    return {**row, **prices, "date": _maybe_edge_case(rng, 0.01, [None], row["date"])}


def _generate_stored_prices(rng):
    rows = []
    for symbol in STORED:
        close = 50.0
        last_day = rng.choice([-3, 2, 2, 10, 12]) if symbol != "BTC-USD" else 1
        for day in range(last_day - rng.choice([70, 250, 420]), last_day + 1):
            if rng.random() < 0.05 or (jan(day).weekday() > 4 and "-USD" not in symbol):
                continue
            close = (
                187.44
                if symbol == "FLAT"
                else round(close * rng.uniform(0.96, 1.04), 2)
            )
            row = {
                "symbol": symbol,
                "date": jan(day),
                "open": close,
                "high": close + rng.choice([1, 1, 1, -1]),
                "low": close - 1,
                "close": close,
                "adj_close": close / 2 if day < -100 and symbol == "AAA" else close,
                "volume": _maybe_edge_case(rng, 0.1, [None, -1, 0, 2**62], 1000),
                "load_ts": _maybe_edge_case(
                    rng, 0.3, [None, at(day, 23), at(day)], at(day + 1)
                ),
            }
            copies = rng.choice([1, 1, 1, 2])
            rows += [
                _corrupt_row(rng, row, 0 if symbol == "FLAT" else 0.04)
                for _ in range(copies)
            ]
    rows += [{**row, "symbol": "RENAMED"} for row in rows if row["symbol"] == "AAA"][
        -70:
    ]
    return [*rows, {"symbol": "UNDATED"}, {"symbol": "LONE", "date": jan(2)}]


def _generate_stored_signals(rng, prices):
    versions = [
        None,
        "ma_0_5_v1",
        "ma_03_007_v1",
        "ma_30_2_v1",
        "ma_2_999999_v1",
        "ma_2_3_v2",
    ]
    keys = [(row["symbol"], row.get("date")) for row in prices if rng.random() < 0.6]
    orphan_keys = [
        (symbol, jan(rng.randint(1, 14))) for symbol in [*WATCHED_SYMBOLS, "GONE"] * 3
    ]
    return [
        {
            "symbol": symbol,
            "as_of": day,
            "fast_ma": rng.choice([1.0, 2.0, None, NAN]),
            "slow_ma": rng.choice([1.0, None]),
            "signal": rng.choice(["BUY", "SELL", "SELL", None]),
            "next_day_signal": rng.choice(["BUY", "SELL", None]),
            "model_version": _maybe_edge_case(rng, 0.3, versions, "ma_9_30_v1"),
            "load_ts": rng.choice([None, at(1), at(2)]),
        }
        for symbol, day in keys + orphan_keys
    ]


def _generate_staged_bars(rng, prices):
    dated_prices = [row for row in prices if row.get("load_ts") and row["date"]]
    rows = []
    for batch_id in range(60):
        start = rng.randrange(len(dated_prices))
        date_shift = timedelta(rng.choice([0, 0, 0, 9]))
        load_day = rng.randint(-40, 10)
        for row in dated_prices[start : start + rng.choice([1, 1, 5, 90])]:
            overrides = {
                "batch_id": batch_id,
                "symbol": rng.choice([row["symbol"], row["symbol"].lower()]),
                "feed": FEEDS[batch_id % 3],
                "date": row["date"] + date_shift,
                "volume": _maybe_edge_case(rng, 0.3, RAW_VOLUMES, "1000"),
                "load_ts": at(load_day, rng.choice([0, 0, 23])),
            }
            rows.append(_corrupt_row(rng, {**row, **overrides}, 0.03))
    return [
        *rows,
        {"batch_id": 99, "symbol": "nodate", "feed": "csv", "load_ts": at(1)},
    ]


def _generate_watchlists(rng):
    lengths = [
        None,
        None,
        None,
        "3",
        " 07 ",
        "60",
        "1",
        "999999",
        "0",
        "1000000",
        "+5",
        "",
        "٣",
    ]
    padding = ["", "", " ", "\t", "\n", "\u00a0", "\u3000"]
    symbol_lists = [WATCHED_SYMBOLS, [], ["", " "]]
    symbol_lists += [
        rng.choices(WATCHED_SYMBOLS, k=rng.randint(1, 7)) for _ in range(20)
    ]
    return [
        {
            "watchlist_id": watchlist_id,
            "symbols": ",".join(
                rng.choice(padding)
                + rng.choice([symbol, symbol.lower()])
                + rng.choice(padding)
                for symbol in symbols
            ),
            "fast_len": rng.choice(lengths),
            "slow_len": rng.choice(lengths),
        }
        for watchlist_id, symbols in enumerate(symbol_lists)
    ]


def _requests(rng):
    return [
        {
            "request_id": request_id,
            "symbol": rng.choice([*WATCHED_SYMBOLS, "aaa", "btc-usd", "other"]),
            "start_text": _maybe_edge_case(
                rng, 0.25, EDGE_CASE_DATES, str(jan(rng.randint(-9, 5)))
            ),
            "end_text": _maybe_edge_case(
                rng, 0.4, [None, *EDGE_CASE_DATES], str(jan(rng.randint(0, 12)))
            ),
            "requested_at": at(rng.randint(5, 9), rng.choice([0, 23])),
        }
        for request_id in range(30)
    ]


def _generate_payloads(rng, requests):
    fetches = [
        (symbol, at(rng.randint(2, 12), rng.choice([0, 12])), None)
        for symbol in [*WATCHED_SYMBOLS, "BTC-USD", "BTC-USD", "UNWATCHED"] * 5
    ]
    for request in requests * 2:
        latency = timedelta(seconds=rng.choice([-1, 0, 1.5, 3600, 3600.000001]))
        symbol = _maybe_edge_case(rng, 0.1, WATCHED_SYMBOLS, request["symbol"])
        fetches.append(
            (symbol, request["requested_at"] + latency, request["request_id"])
        )
    rows = [
        {
            "symbol": rng.choice([symbol, symbol.lower()]),
            "fetched_at": fetched_at,
            "request_id": request_id,
            "feed": feed,
            "attempt": rng.choice([1, 1, 2]),
            "page": rng.choice([0, 0, 1, 3]),
            "status": _maybe_edge_case(rng, 0.2, [None, 429, 500], 200),
            "body": "{broken" if symbol == "DOWN" else _generate_body(rng, feed),
        }
        for symbol, fetched_at, request_id in fetches
        for feed in rng.choices(FEEDS, k=6)
    ]
    return [{"payload_id": payload_id, **row} for payload_id, row in enumerate(rows)]


def _generate_body(rng, feed):
    last_day = rng.randint(-2, 12)
    days = [jan(last_day - rng.randint(0, 6)) for _ in range(rng.randint(0, 6))]
    if feed in ("csv", "adjusted_csv"):
        body = _generate_csv_body(rng, days)
    elif feed in MAP_FEEDS:
        body = _generate_date_map_body(rng, days, *MAP_FEEDS[feed])
    else:
        body = (
            _generate_column_arrays_body
            if feed == "column_arrays"
            else _generate_row_arrays_body
        )(rng, days)
    corrupted_bodies = [
        body[:-1],
        body + "]",
        body + " x",
        body.replace('"', "'"),
        f"\n {body} \n",
    ]
    return _maybe_edge_case(rng, 0.2, MALFORMED_BODIES + corrupted_bodies, body)


def _generate_price(rng):
    return rng.choice([10, 10.5, 11.25, 50, 187.44])


def _generate_csv_body(rng, days):
    columns = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]
    rng.shuffle(columns)
    columns = _maybe_edge_case(
        rng, 0.2, [columns[1:], [*columns, "Close"], ["open", *columns]], columns
    )
    lines = [",".join([_maybe_edge_case(rng, 0.2, ["Price"], "Date"), *columns])]
    for day in days:
        cells = [
            _maybe_edge_case(rng, 0.15, EDGE_CASE_CELLS, str(_generate_price(rng)))
            for _ in columns
        ]
        line = ",".join(
            [_maybe_edge_case(rng, 0.15, EDGE_CASE_DATES, str(day)), *cells]
        )
        lines.append(_maybe_edge_case(rng, 0.1, ["", line[:14], line + ",9"], line))
    return rng.choice(["\n", "\r\n"]).join(lines)


def _generate_date_map_body(rng, days, series_key, fields):
    entries = []
    for day in days:
        present_fields = [name for name in fields if rng.random() < 0.9]
        values = {
            name: _maybe_edge_case(
                rng, 0.1, EDGE_CASE_JSON_VALUES, str(_generate_price(rng))
            )
            for name in present_fields
        }
        entry = _maybe_edge_case(
            rng, 0.15, [None, {}, [], 3, "x", json.dumps(values)], values
        )
        key = _maybe_edge_case(rng, 0.1, EDGE_CASE_DATES, str(day))
        entries.append(f"{json.dumps(key)}: {json.dumps(entry)}")
    content = "{" + ", ".join(entries) + "}"
    content = _maybe_edge_case(rng, 0.1, ["[]", json.dumps(content)], content)
    return f'{{"About": {{}}, "{series_key}": {content}}}'


def _generate_epoch(rng, day, units_per_day):
    epoch = (day - date(1970, 1, 1)).days * units_per_day + rng.choice(
        [0, units_per_day - 1]
    )
    return _maybe_edge_case(
        rng, 0.2, [None, str(epoch), float(epoch), -1, 10**18, 10**25], epoch
    )


def _generate_column_arrays_body(rng, days):
    body = {
        name: [
            _maybe_edge_case(rng, 0.1, EDGE_CASE_JSON_VALUES, _generate_price(rng))
            for _ in days
        ]
        for name in "ohlcv"
    }
    body |= {"s": "ok", "t": [_generate_epoch(rng, day, 86_400) for day in days]}
    overrides = [
        {"s": "OK"},
        {"v": None},
        {"v": 5},
        {"o": [1] * 9},
        {"c": json.dumps(body["c"])},
    ]
    body |= _maybe_edge_case(rng, 0.3, overrides, {})
    body.pop(_maybe_edge_case(rng, 0.2, "vvh", None), None)
    return json.dumps(body)


def _generate_row_arrays_body(rng, days):
    elements = []
    for day in days:
        values = [
            _maybe_edge_case(
                rng, 0.08, EDGE_CASE_JSON_VALUES, str(_generate_price(rng))
            )
            for _ in range(6)
        ]
        element = [_generate_epoch(rng, day, 86_400_000), *values]
        edge_cases = [None, {}, element[:5], element[:6], json.dumps(element)]
        elements.append(_maybe_edge_case(rng, 0.2, edge_cases, element))
    return json.dumps(elements)
