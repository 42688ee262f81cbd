"""Tests for the daily run, backfills, merges and exports against an on-disk store."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from candlewick.operators.signals import Lengths
from candlewick.plans import export, queries
from candlewick.plans.backfill import run_backfill
from candlewick.plans.daily import History, run_daily
from candlewick.plans.maintenance import (
    reconcile_signals,
    merge_batch,
    repair_labels,
    update_signals,
)
from candlewick.plans.reports import INVALID_DATE_MESSAGE
from candlewick.plans.screening import screen_and_merge
from candlewick.plans.symbol_loads import load_symbol_tables
from candlewick.schemas import (
    BACKFILL_REQUESTS,
    FEED_ROUTES,
    PAYLOADS,
    PRICES,
    SIGNALS,
    STAGED_BARS,
)
from candlewick.sources import tables
from candlewick.sources.editions import read_current
from candlewick.sources.payloads import stream_payloads
from candlewick.sources.store import Store
from candlewick.streaming.loads import load_responses
from tests.brute_force import signal_rows
from tests.helpers import (
    NOW,
    ROUTES,
    assert_same_rows,
    at,
    bar,
    make_csv_body,
    list_data_files,
    make_df,
    jan,
    make_response,
    collect_sorted_rows,
    series,
    staged,
    interrupt_before_merge,
    make_symbol_df,
    unreadable,
    write_parquet,
    write_tables,
)

LENGTHS = Lengths(2, 3)
CLOSES = [10, 12, 14, 10, 6, 8, 16]

# Synthetic response body, deliberately truncated.
TRUNCATED_BODY = '{"Time Series (Daily)": {"2024-01'

RETIRED_MODEL_SIGNALS = [
    dict(zip(SIGNALS.names, ("AAA", jan(day), 2, 1, "BUY", "BUY", "ma_9_30_v1", NOW)))
    for day in (1, 2, 3)
]


def daily(store, responses, symbols=("AAA",), now=NOW, **options):
    spark = store.spark
    payloads_df = make_df(spark, responses, PAYLOADS)
    routes_df = make_df(spark, ROUTES, FEED_ROUTES)
    symbols_df = make_symbol_df(spark, *symbols)
    return run_daily(
        store, symbols_df, payloads_df, routes_df, now=now, lengths=LENGTHS, **options
    ).summary


def seed_store(store, bars):
    signals = [dict(zip(SIGNALS.names, row)) for row in signal_rows(bars, 2, 3)]
    store.adopt(make_df(store.spark, bars), make_df(store.spark, signals, SIGNALS))


def assert_store_matches(store, bars):
    closes = [(row["symbol"], row["date"], float(row["close"])) for row in bars]
    assert_same_rows(store.prices.read().select("symbol", "date", "close"), closes)
    assert_same_rows(store.signals.read().drop("load_ts"), signal_rows(bars, 2, 3))


def test_incremental_runs_match_full_load(spark, tmp_path):
    responses = [
        make_response("aaa", "csv", make_csv_body(dict(enumerate(CLOSES, -1))))
    ]
    daily(Store(spark, str(tmp_path), "month"), responses, now=at(0, 23))
    store = Store(spark, str(tmp_path))
    daily(store, responses, now=at(1, 23), repair=False)
    daily(store, responses, now=at(5, 23))

    partitions = {
        name.partition("/")[0] for name in list_data_files(store.signals.path)
    }
    assert partitions == {"month=0", "month=202312", "month=202401"}
    assert_store_matches(store, series("AAA", CLOSES, start=-1))
    load_timestamps = [
        ts for _, ts in collect_sorted_rows(store.prices.read(), "date", "load_ts")
    ]
    assert load_timestamps == [at(0, 23)] * 2 + [at(1, 23)] + [at(5, 23)] * 4


def test_batch_history_resets_moving_averages(store):
    seed_store(store, series("AAA", [1, 2, 3]))
    daily(
        store,
        [make_response("AAA", "csv", make_csv_body({4: 9}))],
        history=History.BATCH,
    )
    signals = collect_sorted_rows(
        store.signals.read(), "as_of", "slow_ma", "signal", "next_day_signal"
    )
    assert signals[-2:] == [(jan(3), 2, "BUY", "BUY"), (jan(4), 9, "SELL", None)]


def test_failed_symbol_does_not_block_other_symbols(store, caplog):
    existing_bars = series("BROKEN", [5]) + series("CURRENT", [5], start=10)
    seed_store(store, existing_bars)
    responses = [
        make_response(symbol, "equity_map", TRUNCATED_BODY)
        for symbol in ("AAA", "BROKEN", "CURRENT")
    ]
    responses.append(make_response("AAA", "adjusted_csv", make_csv_body({1: 1, 2: 2})))
    summary = daily(store, responses, ("AAA", "BROKEN", "CURRENT", "SILENT"))

    assert collect_sorted_rows(summary) == [
        ("AAA", 2, 2, False, None),
        ("BROKEN", None, None, True, "No bars: invalid JSON from feed equity_map"),
        ("CURRENT", 0, 0, False, None),
        ("SILENT", 0, 0, False, None),
    ]
    assert_store_matches(store, existing_bars + series("AAA", [1, 2]))
    assert read_current(store.spark, f"{store.location}/runs/daily").count() == 4
    assert "had 2 failures" in caplog.text

    error_response = make_response("DOWN", "csv", None, status=503)
    daily(
        store,
        [
            error_response,
            error_response,
            make_response("EMPTY", "csv", make_csv_body({})),
        ],
        ("DOWN", "EMPTY"),
    )
    failures_df = store.spark.read.parquet(f"{store.location}/failures/*")
    assert collect_sorted_rows(
        failures_df, "symbol", "cause", "responses", "failed_responses"
    ) == [
        ("BROKEN", "undecodable", 1, 1),
        ("DOWN", "feeds_down", 1, 1),
        ("EMPTY", "no_data", 1, 0),
        ("SILENT", "no_response", 0, 0),
    ]


@pytest.mark.parametrize("job", ["repair", "no repair", "stream"])
def test_retired_model_signals_only_get_label_updates(spark, store, tmp_path, job):
    store.adopt(
        make_df(spark, series("AAA", [9, 8, 7])),
        make_df(spark, RETIRED_MODEL_SIGNALS, SIGNALS),
    )
    responses = [make_response("AAA", "csv", make_csv_body({4: 6}))]
    if job == "stream":
        write_parquet(tmp_path / "landed" / "1.parquet", responses, PAYLOADS)
        inputs = stream_payloads(spark, f"{tmp_path}/landed"), make_df(
            spark, ROUTES, FEED_ROUTES
        )
        symbols_df = make_symbol_df(spark, "AAA")
        state_path = f"{tmp_path}/state"
        load_responses(store, symbols_df, *inputs, state_path, now=NOW, lengths=LENGTHS)
    else:
        daily(store, responses, repair=job == "repair")
    assert collect_sorted_rows(store.signals.read()) == [
        ("AAA", jan(1), 2, 1, "BUY", "BUY", "ma_9_30_v1", NOW),
        ("AAA", jan(2), 2, 1, "BUY", "BUY", "ma_9_30_v1", NOW),
        ("AAA", jan(3), 2, 1, "BUY", "SELL", "ma_9_30_v1", NOW),
        ("AAA", jan(4), 6.5, 7, "SELL", "SELL", "ma_2_3_v1", NOW),
    ]


@pytest.mark.parametrize(
    ("query", "mark"),
    [
        (queries.incremental_load, "loaded"),
        (queries.incremental_load_batch_history, "loaded"),
        (queries.resume_stopped_run, "added"),
    ],
)
def test_existing_rows_with_same_load_ts_are_not_flagged_as_new(
    spark, tmp_path, query, mark
):
    bars = [bar("AAA", jan(day), day, load_ts=NOW) for day in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path, stored_prices=bars, stored_signals=RETIRED_MODEL_SIGNALS
    )
    assert (
        collect_sorted_rows(query(spark, data_dir, NOW), mark, "model_version")
        == [(False, "ma_9_30_v1")] * 3
    )


def test_incremental_run_prunes_old_partitions_until_symbol_is_modified(spark, store):
    old_bars = series("AAA", CLOSES, start=-800) + series("GONE", CLOSES, start=-800)
    seed_store(store, old_bars + series("AAA", CLOSES) + series("YOUNG", [1]))
    daily(store, [], now=at(7))
    responses = [
        make_response(symbol, "csv", make_csv_body({8: 3}))
        for symbol in ("AAA", "YOUNG")
    ]
    with unreadable(Path(store.location).glob("*/year=2021/**/*.parquet")):
        daily(store, responses, ("AAA", "GONE", "YOUNG"))
    bars = (
        old_bars
        + series("AAA", [*CLOSES, 3])
        + [bar("YOUNG", jan(1), 1), bar("YOUNG", jan(8), 3)]
    )
    assert_store_matches(store, bars)

    upserted_bars = [bar("GONE", jan(-700), 5), bar("NEW", jan(2), 1)]
    store.prices.upsert(make_df(spark, upserted_bars))
    daily(store, [make_response("NEW", "csv", make_csv_body({1: 7, 2: 7}))], ("NEW",))
    assert_store_matches(store, bars + upserted_bars)


def test_next_run_repairs_label_that_skipped_orphaned_signal(spark, store):
    store.signals.rewrite(make_df(spark, RETIRED_MODEL_SIGNALS[1:2], SIGNALS))
    progress_before = store.progress()
    loaded_df = make_df(spark, [bar("AAA", jan(day), 5) for day in (1, 3)])
    store.prices.upsert(loaded_df)
    update_signals(store, progress_before, loaded_df, now=NOW, label_by_bars=True)
    assert collect_sorted_rows(store.signals.read(), "as_of", "next_day_signal")[0] == (
        jan(1),
        "SELL",
    )
    daily(store, [])
    assert collect_sorted_rows(store.signals.read(), "as_of", "next_day_signal")[0] == (
        jan(1),
        "BUY",
    )


def test_backfill_rewrites_one_bucket_and_rerun_rewrites_no_signals(spark, store):
    bars = [
        row
        for n in range(20)
        for start in (-800, 1)
        for row in series(f"S{n}", CLOSES, start)
    ]
    seed_store(store, bars)
    request = dict(
        zip(BACKFILL_REQUESTS.names, (1, "S3", "2024-1-4", "2024-1-4", at(9)))
    )
    inputs = (
        make_df(spark, [request], BACKFILL_REQUESTS),
        make_df(
            spark,
            [make_response("S3", "csv", make_csv_body({4: 99}), request_id=1)],
            PAYLOADS,
        ),
        make_df(spark, ROUTES, FEED_ROUTES),
    )

    def backfill_and_get_replaced_files():
        before = [
            list_data_files(table.path) for table in (store.prices, store.signals)
        ]
        assert len(before[0]) == len(before[1]) > 10
        run_backfill(store, *inputs, now=NOW, lengths=LENGTHS)
        return before[0] - list_data_files(store.prices.path), before[
            1
        ] - list_data_files(store.signals.path)

    (price_file,), (signal_file,) = backfill_and_get_replaced_files()
    assert (
        Path(price_file).parent == Path(signal_file).parent
        and "year=2024" in price_file
    )
    assert backfill_and_get_replaced_files()[1] == set()


def test_loads_skip_deduplication_when_keys_are_unique(spark, tmp_path, monkeypatch):
    request = dict(
        zip(BACKFILL_REQUESTS.names, (1, "AAA", "2024-1-4", "2024-1-4", at(9)))
    )
    data_dir = write_tables(
        tmp_path,
        stored_prices=series("AAA", CLOSES),
        watchlists=[{"watchlist_id": 1, "symbols": "AAA,MUTE"}],
        backfill_requests=[request],
        payloads=[
            make_response("AAA", "csv", make_csv_body({8: 5})),
            make_response("AAA", "csv", make_csv_body({4: 99}), request_id=1),
        ],
    )
    monkeypatch.setattr(
        tables, "keep_greatest", dedup_spy := Mock(wraps=tables.keep_greatest)
    )
    failures_df = queries.load_failure_log(spark, data_dir)
    assert collect_sorted_rows(failures_df, "task", "symbol", "cause") == [
        ("daily", "MUTE", "no_response")
    ]
    # Only the ledger batches, which are keyed by symbol, contain duplicate keys.
    dedup_keys = {
        call.args[1] for call in dedup_spy.call_args_list if "submitted" in call.kwargs
    }
    assert dedup_keys == {("symbol",)}


@pytest.mark.parametrize("repair", [True, False])
def test_daily_run_recovers_from_interruption_between_writes(store, repair):
    seed_store(store, series("AAA", CLOSES[:2]))
    responses = [make_response("AAA", "csv", make_csv_body(dict(enumerate(CLOSES, 1))))]
    with interrupt_before_merge(store.signals.path):
        daily(store, responses)
    assert store.signals.read().count() == 2
    price_files = list_data_files(store.prices.path)

    summary = daily(store, responses, now=at(10, 23), repair=repair)
    assert collect_sorted_rows(summary, "prices") == [(0,)]
    assert list_data_files(store.prices.path) == price_files
    assert_store_matches(store, series("AAA", CLOSES))


def test_repairs_are_noop_on_consistent_store(store):
    seed_store(store, series("AAA", CLOSES))
    signal_files = list_data_files(store.signals.path)
    assert reconcile_signals(store, now=NOW) == 0
    assert repair_labels(store.signals) == 0
    assert (
        update_signals(store, store.progress(), make_df(store.spark, []), now=NOW) == 0
    )
    assert list_data_files(store.signals.path) == signal_files


def test_interrupted_backfill_completes_on_rerun(spark, store):
    seed_store(store, series("AAA", CLOSES) + series("OTHER", CLOSES))
    raw_requests = [
        ("aaa", "2024-1-3", "2024-01-04"),
        ("NEW", "2024-01-01", None),
        ("OTHER", "2024-02-30", ""),
        ("OTHER", "2024-01-05", "2024-01-04"),
        ("OTHER", "2024-01-01", "2024-01-09"),
    ]
    requests = [
        dict(zip(BACKFILL_REQUESTS.names, (n, *row, at(3))))
        for n, row in enumerate(raw_requests)
    ]
    body = make_csv_body({2: 1, 3: 2, 4: 30, 5: 4})
    responses = [
        make_response(row[0], "csv", body, request_id=n)
        for n, row in enumerate(raw_requests[:4])
    ]
    responses += [make_response("OTHER", "equity_map", TRUNCATED_BODY, request_id=4)]
    inputs = (
        make_df(spark, requests, BACKFILL_REQUESTS),
        make_df(spark, responses, PAYLOADS),
        make_df(spark, ROUTES, FEED_ROUTES),
    )

    with interrupt_before_merge(store.signals.path):
        run_backfill(store, *inputs, now=NOW, lengths=LENGTHS)
    summary = run_backfill(store, *inputs, now=at(11), lengths=LENGTHS).summary

    assert collect_sorted_rows(
        summary, "request_id", "status", "prices", "message"
    ) == [
        (0, "completed", 2, None),
        (1, "completed", 2, None),
        (2, "error", None, INVALID_DATE_MESSAGE),
        (3, "completed", 0, None),
        (4, "error", None, "No bars: invalid JSON from feed equity_map"),
    ]
    backfilled_bars = series("AAA", [10, 12, 2, 30, 6, 8, 16]) + series(
        "NEW", [1, 2], start=2
    )
    assert_store_matches(store, backfilled_bars + series("OTHER", CLOSES))


def test_interrupted_merge_completes_on_rerun(spark, store):
    seed_store(store, series("AAA", CLOSES) + series("OTHER", CLOSES))
    batch_df = make_df(
        spark, [staged("aaa", jan(2), 1), staged("AAA", jan(7), 16)], STAGED_BARS
    )
    with interrupt_before_merge(store.prices.path):
        merge_batch(store, batch_df, now=NOW, lengths=LENGTHS)
    changes = merge_batch(store, batch_df, now=NOW, lengths=LENGTHS)

    assert collect_sorted_rows(changes, "as_of", "change") == [
        (jan(day), "update") for day in (2, 3, 4)
    ]
    assert_store_matches(
        store, series("AAA", [10, 1, *CLOSES[2:]]) + series("OTHER", CLOSES)
    )


def test_quarantined_bar_is_merged_once_next_batch_confirms_it(spark, store, tmp_path):
    history = series("AAA", [100, 101] * 40, start=-79)
    quarantine_path = str(tmp_path / "held")
    seed_store(store, history)
    for day, expected_quarantined in ((1, 1), (2, 0)):
        batch_df = make_df(
            spark, [staged("AAA", jan(day), 140, batch_id=day)], STAGED_BARS
        )
        screen_and_merge(store, batch_df, quarantine_path, now=NOW, lengths=LENGTHS)
        assert read_current(spark, quarantine_path).count() == expected_quarantined
    assert_store_matches(store, history + series("AAA", [140, 140]))


def test_symbol_load_reads_only_affected_tables(spark, tmp_path):
    symbols_df = make_symbol_df(spark, "EMPTY", "A-B")
    existing_bars = series("AAA", [1]) + series("IDLE", [1])
    initial_dfs = make_df(spark, existing_bars), make_df(
        spark, RETIRED_MODEL_SIGNALS, SIGNALS
    )

    def load_bars(*bars):
        batch_df = make_df(spark, bars)
        return load_symbol_tables(
            str(tmp_path), symbols_df, batch_df, *initial_dfs, now=NOW, lengths=LENGTHS
        )

    load_bars(bar("AAA", jan(2), 2))
    assert pq.read_table(tmp_path / "prices_empty").schema.names == PRICES.names
    with unreadable(tmp_path.glob("*_idle/*.parquet")):
        report = load_bars(bar("AAA", jan(4), 4), bar("A_B", jan(4), 4))
    assert collect_sorted_rows(report.drop("slug")) == [
        ("A-B", "refused", None, None, None, None, None),
        ("AAA", "loaded", 3, 4, 2, jan(4), 4),
        ("A_B", "refused", None, None, None, None, None),
        ("EMPTY", "untouched", 0, 0, 0, None, None),
        ("IDLE", "untouched", 1, 0, 0, jan(1), 1),
    ]


def test_export_overwrites_previous_output_and_rejects_slug_collisions(spark, tmp_path):
    path = str(tmp_path)
    special_symbol = "../É *%"
    long_symbol = "Z" * 300
    signals_df = make_df(spark, [{"symbol": "A-B", "as_of": jan(1)}], SIGNALS)
    prices = (
        series("A-B", [1, 2]) * 2
        + series(special_symbol, [3])
        + series(long_symbol, [4])
    )

    def read_closes(symbol):
        return collect_sorted_rows(
            export.read_exported(spark, path, export.PRICE_DATASET_SPEC, symbol),
            "close",
        )

    first_export = export.export_by_symbol(
        make_df(spark, prices), signals_df, path, sets_per_shelf=1
    )
    assert collect_sorted_rows(first_export)[1] == (
        "A-B",
        "a_b",
        "prices_a_b",
        "pred_ma_crossover_a_b",
        False,
        2,
        1,
    )
    assert (read_closes("A-B"), read_closes("A_B"), read_closes(special_symbol)) == (
        [(1,), (2,)],
        [],
        [(3,)],
    )
    assert any(
        "data_set=pred_ma_crossover_a_b/" in name for name in list_data_files(path)
    )

    second_export = export.export_by_symbol(
        make_df(spark, [*prices, bar("A_B", None, 1)]), signals_df, path
    )
    assert collect_sorted_rows(
        second_export, "symbol", "clash", "price_rows", "signal_rows"
    ) == [
        (special_symbol, False, 1, 0),
        ("A-B", True, None, None),
        ("A_B", True, None, None),
        (long_symbol, False, 1, 0),
    ]
    assert (read_closes("A-B"), read_closes(long_symbol)) == ([], [(4,)])
