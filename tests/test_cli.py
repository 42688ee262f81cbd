"""Test the CLI end to end against a single store."""

import pytest

from candlewick.cli import execute, parse_options
from candlewick.sources.editions import get_current_edition_path
from candlewick.sources.store import Store
from tests.brute_force import signal_rows
from tests.helpers import (
    assert_same_rows,
    make_csv_body,
    jan,
    make_response,
    collect_sorted_rows,
    series,
    staged,
    write_tables,
)


def test_store_lifecycle(spark, tmp_path):
    store_path = str(tmp_path / "store")
    reports_path = str(tmp_path / "reports")
    inputs = write_tables(
        tmp_path / "inputs",
        watchlists=[{"watchlist_id": 1, "symbols": "AAA"}],
        stored_prices=series("AAA", [10, 12]),
        staged_bars=[staged("AAA", jan(2), 11), staged("AAA", jan(3), -1)],
        payloads=[
            make_response("AAA", "csv", make_csv_body({3: 14, 4: 10, 5: 6})),
            make_response("AAA", "csv", make_csv_body({1: 9}), request_id=7),
        ],
    )
    path_args = f"--inputs {inputs} --store {store_path}"

    def run_cli(command):
        common_args = (
            f"--fast 2 --slow 3 --now 2024-01-04T22:00 --output {reports_path}"
        )
        execute(spark, parse_options(f"{command} {common_args}".split()))

    def read_report(*columns, path=reports_path):
        return collect_sorted_rows(
            spark.read.parquet(get_current_edition_path(spark, path)), *columns
        )

    run_cli(f"adopt {path_args}")
    run_cli(f"plan {path_args} --symbols aaa")
    assert read_report("try_order", "page_start", "page_end") == [
        (n, jan(3), jan(4)) for n in (1, 2, 3)
    ]
    run_cli(f"run {path_args}")
    assert read_report() == [("AAA", 2, 2, False, None)]
    run_cli(f"backfill {path_args} --symbol aaa --start 2024-1-1 --request-id 7")
    assert read_report("status", "prices") == [("completed", 1)]
    run_cli(f"merge {path_args} --screen {tmp_path}/held")
    assert read_report("close", path=f"{tmp_path}/held") == [(-1,)]

    expected = signal_rows(series("AAA", [9, 11, 14, 10]), 2, 3)
    assert_same_rows(Store(spark, store_path).signals.read().drop("load_ts"), expected)
    run_cli(f"query ma_crossover --inputs {store_path}")
    assert_same_rows(read_report(), expected)
    with pytest.raises(ValueError, match="takes no average lengths"):
        run_cli(f"query period_bars --inputs {store_path}")


def test_monitor_writes_table_to_given_path(spark, tmp_path, capsys):
    inputs = write_tables(
        tmp_path / "inputs", payloads=[make_response("aaa", "csv", None, status=500)]
    )
    command = f"monitor outages --inputs {inputs} --to {tmp_path}/table --state {tmp_path}/state"
    execute(spark, parse_options(command.split()))
    assert "|AAA" in capsys.readouterr().out
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/table"), "symbol", "failures"
    ) == [("AAA", 1)]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run --inputs a --store b --fast 0", "from 1 to 999999"),
        ("run --inputs a", "--store"),
        ("backfill --inputs a --store b --symbol AAA", "--request-id"),
        ("query nonsense --inputs a", "invalid choice"),
    ],
)
def test_rejects_invalid_options_before_spark_starts(capsys, command, complaint):
    with pytest.raises(SystemExit):
        parse_options(command.split())
    assert complaint in capsys.readouterr().err
