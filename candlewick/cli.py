"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick import catalog, schemas
from candlewick.functions.dates import as_utc
from candlewick.operators.bars import conform_bars
from candlewick.operators.coverage import (
    build_fetch_windows,
    split_into_pages,
    build_request_windows,
)
from candlewick.operators.fetches import route_feeds
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths
from candlewick.operators.watchlists import symbol_universe
from candlewick.plans.backfill import run_backfill
from candlewick.plans.daily import History, run_daily
from candlewick.plans.export import export_by_symbol
from candlewick.plans.maintenance import reconcile_signals, merge_batch
from candlewick.plans.screening import screen_and_merge
from candlewick.plans.symbol_loads import load_symbol_tables
from candlewick.session import build_session
from candlewick.sources.editions import publish
from candlewick.sources.snapshot import Snapshot
from candlewick.sources.store import PERIOD_EXPRESSIONS, Store
from candlewick.streaming.latest_signal import track_latest_signals
from candlewick.streaming.loads import load_responses
from candlewick.streaming.monitors import (
    track_backfill_latency,
    track_feed_health,
    track_outages,
)

_log = logging.getLogger(__name__)


class Commands:
    """The subcommands over one set of parsed options. Each returns its report, if it has one."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options

    def adopt(self) -> None:
        """Start a store from price and signal tables that were kept elsewhere."""
        self._store().adopt(
            self._inputs().stored_prices(), self._inputs().stored_signals()
        )

    def plan(self) -> DataFrame:
        """List the pages that a downloader should fetch, with the feeds to try for each."""
        options, inputs = self.options, self._inputs()
        if options.backfills:
            windows = build_request_windows(inputs.backfill_requests())
        else:
            prices = self._store().prices.read()
            today = options.now.date()
            windows = build_fetch_windows(
                self._symbols(), prices, today, options.start, options.end
            )
        feeds = route_feeds(windows.select("symbol").distinct(), inputs.feed_routes())
        return split_into_pages(windows).join(feeds, "symbol")

    def run(self) -> DataFrame:
        """Load the bars that each symbol is missing and update its signals."""
        inputs = self._inputs()
        return run_daily(
            self._store(),
            self._symbols(),
            inputs.payloads(),
            inputs.feed_routes(),
            history=self.options.history,
            repair=self.options.repair,
            **self._settings(),
        ).summary

    def backfill(self) -> DataFrame:
        """Reload requested date ranges over the stored bars."""
        inputs = self._inputs()
        payloads = inputs.payloads()
        routes = inputs.feed_routes()
        run = run_backfill(
            self._store(), self._requests(), payloads, routes, **self._settings()
        )
        return run.summary

    def stream(self) -> None:
        """Load the response files that have landed since the last call."""
        inputs = self._inputs()
        load_responses(
            self._store(),
            self._symbols(),
            inputs.payload_stream(self.options.files_per_batch),
            inputs.feed_routes(),
            self.options.state,
            **self._settings(),
        )

    def monitor(self) -> DataFrame:
        """Bring a monitoring table up to date with the files landed since the last call."""
        options, inputs = self.options, self._inputs()
        if options.subject == "signals":
            board = options.to, options.state, options.lengths, options.buckets
            return track_latest_signals(inputs.stream("staged_bars"), *board)
        arguments = inputs.payload_stream(), options.to, options.state
        if options.subject == "latency":
            return track_backfill_latency(
                inputs.stream("backfill_requests"), *arguments
            )
        return (track_outages if options.subject == "outages" else track_feed_health)(
            *arguments
        )

    def merge(self) -> DataFrame:
        """Merge staged bars and refresh the signals that they change."""
        store = self._store()
        batch = self._inputs().staged_bars()
        if self.options.screen:
            return screen_and_merge(
                store, batch, self.options.screen, **self._settings()
            )
        return merge_batch(store, batch, **self._settings())

    def repair(self) -> None:
        """Give every stored bar a signal and set every next-day label."""
        _log.info(
            "Wrote %d signal rows", reconcile_signals(self._store(), **self._settings())
        )

    def export(self) -> DataFrame:
        """Publish a price and a signal data set for every symbol."""
        store = self._store()
        return export_by_symbol(
            store.prices.read(), store.signals.read(), self.options.to
        )

    def tables(self) -> DataFrame:
        """Merge staged bars into a price and a signal table of each symbol's own."""
        inputs = self._inputs()
        starts = inputs.stored_prices(), inputs.stored_signals()
        symbols = self._symbols()
        batch = conform_bars(inputs.staged_bars())
        return load_symbol_tables(
            self.options.to, symbols, batch, *starts, **self._settings()
        )

    def query(self) -> DataFrame:
        """Run one of the named queries on a folder of tables, which is left unchanged."""
        return catalog.run(
            self.options.name, self.spark, self.options.inputs, **self._settings()
        )

    def _inputs(self) -> Snapshot:
        return Snapshot(self.spark, self.options.inputs)

    def _store(self) -> Store:
        return Store(
            self.spark, self.options.store, self.options.period, self.options.buckets
        )

    def _settings(self) -> dict:
        return {"now": self.options.now, "lengths": self.options.lengths}

    def _symbols(self) -> DataFrame:
        if self.options.symbols is None:
            return symbol_universe(self._inputs().watchlists())
        return symbol_universe(
            self.spark.createDataFrame([(self.options.symbols,)], ["symbols"])
        )

    def _requests(self) -> DataFrame:
        options = self.options
        if options.symbol is None:
            return self._inputs().backfill_requests()
        request = (
            options.request_id,
            options.symbol,
            options.start,
            options.end,
            options.now,
        )
        return self.spark.createDataFrame([request], schemas.BACKFILL_REQUESTS)


def parse_options(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate a command line, before any session is started."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.lengths = Lengths(options.fast, options.slow)
    except ValueError as error:
        parser.error(str(error))
    if options.command is Commands.backfill:
        given = [
            value is not None
            for value in (options.symbol, options.start, options.request_id)
        ]
        if any(given) != all(given):
            parser.error("A single request needs --symbol, --start and --request-id")
    options.now = as_utc(options.now or datetime.now(UTC))
    return options


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command. The start of its report is shown; ``--output`` writes all of it.

    Daily runs and backfills also keep their whole report in the store, with or without that.
    """
    report = options.command(Commands(spark, options))
    if report is not None:
        if options.output:
            report = publish(report, options.output)
        report.show(truncate=False)


def main() -> None:
    """Run the command that the process was started with."""
    options = parse_options()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlewick").setLevel(logging.INFO)
    with build_session() as spark:
        execute(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    folders = {
        "inputs": "folder of input tables",
        "store": "folder of the price and signal tables",
        "state": "folder in which the stream records its progress",
        "to": "folder to write to",
    }

    def add(command: Callable, *needed: str) -> argparse.ArgumentParser:
        summary = command.__doc__
        own = subcommands.add_parser(
            command.__name__, help=summary, description=summary
        )
        own.set_defaults(command=command)
        for name in needed:
            own.add_argument(f"--{name}", required=True, help=folders[name])
        if "store" in needed:
            own.add_argument(
                "--period",
                choices=PERIOD_EXPRESSIONS,
                help="how a new store is partitioned",
            )
            own.add_argument(
                "--buckets", type=int, help="how many symbol buckets a new store has"
            )
        own.add_argument(
            "--fast", type=int, default=DEFAULT_LENGTHS.fast, help="fast length"
        )
        own.add_argument(
            "--slow", type=int, default=DEFAULT_LENGTHS.slow, help="slow length"
        )
        own.add_argument(
            "--now", type=datetime.fromisoformat, help="the run's clock, in UTC"
        )
        own.add_argument(
            "--output", help="folder under which to write the report as Parquet"
        )
        return own

    add(Commands.adopt, "inputs", "store")
    plan = add(Commands.plan, "inputs", "store")
    plan.add_argument(
        "--start", type=date.fromisoformat, help="instead of the first missing date"
    )
    plan.add_argument("--end", type=date.fromisoformat, help="instead of today")
    plan.add_argument(
        "--backfills", action="store_true", help="for the backfill requests"
    )
    run = add(Commands.run, "inputs", "store")
    run.add_argument(
        "--history", type=History, choices=list(History), default=History.STORED
    )
    run.add_argument(
        "--no-repair",
        dest="repair",
        action="store_false",
        help="skip symbols without new bars",
    )
    backfill = add(Commands.backfill, "inputs", "store")
    backfill.add_argument(
        "--symbol", help="serve this one request instead of the request table"
    )
    backfill.add_argument("--start", help="its first date")
    backfill.add_argument("--end", help="its last date; today if absent")
    backfill.add_argument(
        "--request-id", type=int, help="the id under which its responses landed"
    )
    stream = add(Commands.stream, "inputs", "store", "state")
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to load in one step"
    )
    monitor = add(Commands.monitor, "inputs", "to", "state")
    monitor.add_argument("subject", choices=("health", "outages", "latency", "signals"))
    monitor.add_argument(
        "--buckets", type=int, help="how many buckets a new signal board has"
    )
    merge = add(Commands.merge, "inputs", "store")
    merge.add_argument("--screen", help="folder in which to set suspicious bars aside")
    add(Commands.repair, "store")
    add(Commands.export, "store", "to")
    tables = add(Commands.tables, "inputs", "to")
    query = add(Commands.query, "inputs")
    query.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="%(choices)s"
    )
    for command in (plan, run, stream, tables):
        command.add_argument(
            "--symbols", help="comma-separated, instead of the watch lists"
        )
    return parser
