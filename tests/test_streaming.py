"""Streams reach the same result however their files are cut, ordered, repeated or interrupted."""

import random

import pyarrow.parquet as pq
import pytest

from candlewick.operators.coverage import clip_to_window
from candlewick.operators.watchlists import symbol_universe
from candlewick.schemas import BACKFILL_REQUESTS, FEED_ROUTES, PAYLOADS, STAGED_BARS
from candlewick.sources.payloads import stream_payloads
from candlewick.sources.snapshot import TABLE_SCHEMAS, Snapshot
from candlewick.sources.tables import read_bucket_count
from candlewick.statements import build_statement
from candlewick.streaming import latest_signal, loads, monitors
from tests.helpers import (
    NOW,
    ROUTES,
    assert_same_table,
    at,
    make_csv_body,
    list_data_files,
    make_df,
    jan,
    make_response,
    collect_sorted_rows,
    run_sql,
    staged,
    interrupt_after_merge,
    make_symbol_df,
    write_parquet,
)


class SnapshotBatchWriter:
    """Lands a snapshot's tables in two overlapping, shuffled parts, keeping each fetch whole."""

    def __init__(self, spark, source, folder):
        self.source, self.folder = source, folder
        self.inputs = Snapshot(spark, str(folder))
        self.table = str(folder / "table")
        self.state = str(folder / "state")

    def land(self, part):
        for name in ("payloads", "staged_bars", "backfill_requests"):
            rows = pq.read_table(f"{self.source}/{name}.parquet").to_pylist()
            chosen = [row for row in rows if part in self._parts(name, row)]
            write_parquet(
                self.folder / f"{name}.parquet" / f"{part}.parquet",
                chosen,
                TABLE_SCHEMAS[name],
            )

    def assert_survives_a_stop(self, start, query, stop_after=None):
        """Run ``start`` on one part, stop it just after a write on the other, and run it again."""
        self.land(0)
        start()
        self.land(1)
        with interrupt_after_merge(stop_after or self.table):
            start()
        assert_same_table(
            start().toArrow(), run_sql(self.source, build_statement(query))
        )

    @staticmethod
    def _parts(name, row):
        identity = (
            (row["symbol"].upper(), row["fetched_at"]) if name == "payloads" else row
        )
        choices = (
            [[0], [1]] if name == "backfill_requests" else [[0], [0], [1], [1], [0, 1]]
        )
        return random.Random(str(identity)).choice(choices)


@pytest.fixture
def landing(spark, awkward_folder, tmp_path):
    return SnapshotBatchWriter(spark, awkward_folder, tmp_path)


def test_loading_responses(spark, store, landing, awkward_folder):
    fixed = Snapshot(spark, awkward_folder)
    store.adopt(fixed.stored_prices(), fixed.stored_signals())
    symbols = symbol_universe(fixed.watchlists())
    routes = fixed.feed_routes()

    def start():
        payloads = landing.inputs.payload_stream()
        windows = loads.load_responses(
            store, symbols, payloads, routes, landing.state, now=NOW
        )
        return clip_to_window(store.bars_with_signals(), windows).drop("load_ts")

    landing.assert_survives_a_stop(start, "stream_load", stop_after=store.prices.path)


def test_upserting_batches(spark, store, landing, awkward_folder):
    store.prices.rewrite(Snapshot(spark, awkward_folder).stored_prices())

    def start():
        loads.upsert_batches(
            store.prices, landing.inputs.stream("staged_bars"), landing.state
        )
        return store.prices.read()

    landing.assert_survives_a_stop(
        start, "stream_upsert_prices", stop_after=store.prices.path
    )


@pytest.mark.parametrize(
    ("query", "job", "tables"),
    [
        ("stream_latest_signal", latest_signal.track_latest_signals, ["staged_bars"]),
        ("stream_feed_health", monitors.track_feed_health, ["payloads"]),
        ("stream_feed_outages", monitors.track_outages, ["payloads"]),
        (
            "stream_backfill_latency",
            monitors.track_backfill_latency,
            ["backfill_requests", "payloads"],
        ),
    ],
)
def test_tracking(landing, query, job, tables):
    landing.assert_survives_a_stop(
        lambda: job(*map(landing.inputs.stream, tables), landing.table, landing.state),
        query,
    )


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_bars_wait_for_the_start_whose_window_reaches_them(
    spark, store, tmp_path, order
):
    landed = tmp_path / "landed"
    state = str(tmp_path / "state")

    def start(today, *symbols):
        inputs = stream_payloads(spark, str(landed)), make_df(
            spark, ROUTES, FEED_ROUTES
        )
        loads.load_responses(
            store, make_symbol_df(spark, *symbols), *inputs, state, now=at(today)
        )

    for today, day in enumerate(order, 1):
        bodies = {
            "AAA": make_csv_body({day: day, 3: 0, 900: 1}),
            "LATER": make_csv_body({day: 4}),
        }
        sent = [
            make_response(name, "csv", body, fetched_at=at(day))
            for name, body in bodies.items()
        ]
        write_parquet(landed / f"{today}.parquet", sent, PAYLOADS)
        start(today, "AAA")
    assert collect_sorted_rows(store.prices.read(), "date") == [(jan(1),), (jan(2),)]
    start(3, "AAA", "LATER")
    files = list_data_files(store.prices.path)
    start(4, "AAA", "LATER")

    assert list_data_files(store.prices.path) == files
    assert collect_sorted_rows(
        store.bars_with_signals(), "symbol", "date", "slow_ma"
    ) == [
        *[("AAA", jan(1), 1), ("AAA", jan(2), 1.5), ("AAA", jan(3), 1)],
        *[("LATER", jan(1), 4), ("LATER", jan(2), 4)],
    ]


def test_the_board_is_not_rewritten_for_bars_that_change_nothing(spark, landing):
    history = [staged("AAA", jan(day), day) for day in range(60)]
    arrivals = [history, [history[-1], staged("AAA", jan(0), 99, load_ts=at(9))]]
    files = []
    for number, rows in enumerate(arrivals):
        write_parquet(
            landing.folder / "staged_bars.parquet" / f"{number}.parquet",
            rows,
            STAGED_BARS,
        )
        batches = landing.inputs.stream("staged_bars")
        latest_signal.track_latest_signals(
            batches, landing.table, landing.state, buckets=3
        )
        files.append(list_data_files(landing.table))
    assert files[0] and files[0] == files[1]
    assert read_bucket_count(spark, landing.table) == 3


def test_monitors_keep_their_bounds_however_late_a_response_lands(landing):
    folder, inputs = landing.folder, landing.inputs
    moments = [at(1), at(2, 12), at(4, microseconds=1)]
    failures = [
        make_response("A", "csv", None, status=None, fetched_at=when)
        for when in moments
    ]
    waits = [at(1, 1), at(1, 1, microseconds=1), at(1, microseconds=-1)]
    answers = [
        make_response("A", "other", "x", request_id=1, fetched_at=when)
        for when in waits
    ]
    request = {"request_id": 1, "symbol": "a", "start_text": "", "requested_at": at(1)}
    much_later = make_response("B", "csv", "x", fetched_at=at(900))
    write_parquet(
        folder / "payloads.parquet" / "1.parquet", [much_later, failures[1]], PAYLOADS
    )
    write_parquet(folder / "backfill_requests.parquet", [request], BACKFILL_REQUESTS)

    def run(job, *streams):
        own = folder / job.__name__
        return job(*streams, inputs.payload_stream(), f"{own}/table", f"{own}/state")

    run(monitors.track_feed_health)
    run(monitors.track_outages)
    write_parquet(
        folder / "payloads.parquet" / "2.parquet", failures + answers, PAYLOADS
    )
    assert (
        sum(
            count
            for (count,) in collect_sorted_rows(
                run(monitors.track_feed_health), "timed_out"
            )
        )
        == 18
    )
    outages = collect_sorted_rows(
        run(monitors.track_outages), "first_failure", "failures"
    )
    assert outages == [(moments[0], 2), (moments[2], 1)]
    latency = run(monitors.track_backfill_latency, inputs.stream("backfill_requests"))
    assert collect_sorted_rows(latency) == [(1, "A", 1, at(1, 1), 3600)]
