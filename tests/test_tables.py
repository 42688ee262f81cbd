"""Tests for keyed tables, staging, versioned outputs (editions) and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JError
from pyspark.sql.functions import raise_error

from candlewick import frames, scratch
from candlewick.files import OwnedFolder
from candlewick.operators import queries
from candlewick.operators.bars import conform_bars
from candlewick.plans.queries import upsert_prices
from candlewick.schemas import PRICES, SIGNALS, STAGED_BARS
from candlewick.sources import editions
from candlewick.sources.snapshot import Snapshot
from candlewick.sources.store import Store
from candlewick.streaming.loads import upsert_batches
from tests.helpers import (
    at,
    bar,
    list_data_files,
    make_df,
    jan,
    collect_sorted_rows,
    staged,
    write_parquet,
)

PRIOR_YEAR_DATE = date(2020, 6, 1)


@pytest.fixture
def shared_folder(spark, tmp_path, monkeypatch):
    folder = tmp_path / "shared"
    scratch.shared_folder(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(folder))
    return folder


def test_missing_and_empty_tables_read_as_empty_dataframes(store):
    missing_df = store.prices.read()
    store.create()
    for df in (missing_df, store.prices.read()):
        assert df.schema == PRICES and df.isEmpty()


def test_new_table_is_readable_as_plain_parquet(spark, store):
    store.create()
    assert (
        spark.read.parquet(store.signals.path).drop("year", "bucket").schema == SIGNALS
    )
    assert pq.read_table(store.prices.path).schema.names == [
        *PRICES.names,
        "year",
        "bucket",
    ]


def test_bucket_count_is_fixed_at_store_creation(spark, tmp_path):
    df = make_df(spark, [bar("A", jan(1), 1)])
    for num_buckets in (1, 5):
        location = f"{tmp_path}/{num_buckets}"
        Store(spark, location, buckets=num_buckets).prices.rewrite(df)
        assert Store(spark, location).prices.layout.buckets == num_buckets
        with pytest.raises(ValueError, match=f"has {num_buckets} buckets"):
            Store(spark, location, buckets=4).prices.upsert(df)


def test_upsert_updates_and_inserts_but_preserves_other_rows_and_partitions(
    spark, store, shared_folder
):
    table = store.prices
    table.rewrite(
        make_df(
            spark,
            [bar("A", PRIOR_YEAR_DATE, 1), bar("A", jan(2), 2), bar("B", jan(2), 3)],
        )
    )
    prior_year_files = list_data_files(Path(table.path, "year=2020"))
    older_version = bar("A", jan(2), 20, volume=None, load_ts=at(0))
    batch_df = make_df(
        spark,
        [older_version, bar("A", jan(3), 29), bar("A", jan(3), 30), bar("A", None, 0)],
    )

    for _ in range(2):
        assert table.upsert(batch_df) == 4
        table.create()
        assert collect_sorted_rows(
            table.read(), "symbol", "date", "close", "volume"
        ) == [
            ("A", PRIOR_YEAR_DATE, 1, 100),
            ("A", jan(2), 20, None),
            ("A", jan(3), 30, 100),
            ("B", jan(2), 3, 100),
        ]
    assert (
        prior_year_files
        and list_data_files(Path(table.path, "year=2020")) == prior_year_files
    )
    assert list(shared_folder.iterdir()) == []


def test_upsert_keeps_newer_stored_row_when_batch_wins_is_false(spark, store):
    store.prices.upsert(make_df(spark, [bar("A", jan(1), 1, load_ts=at(5))]))
    store.prices.upsert(
        make_df(spark, [bar("A", jan(1), 2, load_ts=at(4))]), batch_wins=False
    )
    assert collect_sorted_rows(store.prices.read(), "close") == [(1,)]


def test_data_files_are_sorted_by_symbol_and_date(spark, store):
    rows = [
        bar(symbol, jan(day), day) for day in (9, 2, 5, -400, -402) for symbol in "BA"
    ]
    store.prices.rewrite(make_df(spark, rows * 2))
    files = [
        pq.read_table(Path(store.prices.path, name))
        for name in list_data_files(store.prices.path)
    ]
    keys_per_file = [
        [(row["symbol"], row["date"]) for row in file.to_pylist()] for file in files
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sum(map(len, keys_per_file)) == len(rows)


@pytest.mark.parametrize("symbols", [100, 400])
def test_skewed_year_partition_is_split_into_bounded_write_tasks(
    spark, tmp_path, monkeypatch, symbols
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200)
    table = Store(spark, str(tmp_path), buckets=1).prices
    rows = [bar("OLD", date(year, 6, 1), 1) for year in range(2010, 2024)]
    rows += [
        bar(f"S{n}", jan(day), day) for n in range(symbols) for day in range(1, 11)
    ]
    for write in (table.upsert, table.rewrite):
        write(make_df(spark, rows))
        file_metadata = [
            pq.read_metadata(Path(table.path, name))
            for name in list_data_files(table.path)
        ]
        assert max(metadata.num_rows for metadata in file_metadata) <= 300
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            make_df(spark, rows)
        )


def test_empty_or_failing_batch_leaves_table_unchanged(spark, store, shared_folder):
    df = make_df(spark, [bar("A", jan(1), 1)])
    store.prices.rewrite(df)
    files_before = list_data_files(store.prices.path)
    failing_df = store.prices.read().withColumn(
        "close", raise_error("lost").cast("double")
    )

    assert store.prices.upsert(make_df(spark, [])) == 0
    for write in (store.prices.upsert, store.prices.rewrite):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert list_data_files(store.prices.path) == files_before
    assert list(shared_folder.iterdir()) == []


def test_next_write_completes_interrupted_partition_swap(spark, store):
    table = store.prices
    days = [PRIOR_YEAR_DATE, jan(1)]
    table.rewrite(make_df(spark, [bar("A", PRIOR_YEAR_DATE, 1)]))
    complete_dir, partial_dir = (
        Path(table.path, f".spark-staging-{job_id}") for job_id in "ab"
    )
    for day in days:
        relative_path = f"year={day.year}/bucket=0/part.parquet"
        write_parquet(complete_dir / relative_path, [bar("A", day, 2)], PRICES)
        write_parquet(partial_dir / relative_path, [bar("A", day, -1)], PRICES)
    assert table.read().count() == 1
    (complete_dir / "_SUCCESS").touch()
    for read in (table.read, Snapshot(spark, store.location).stored_prices):
        with pytest.raises(RuntimeError, match="cut short"):
            read()

    table.upsert(make_df(spark, [bar("B", jan(1), 3)]))
    table.create()
    assert collect_sorted_rows(table.read(), "close", "date") == [
        (2, PRIOR_YEAR_DATE),
        (2, jan(1)),
        (3, jan(1)),
    ]


def test_cleanup_failure_is_logged_not_raised(
    spark, store, shared_folder, monkeypatch, caplog
):
    monkeypatch.setattr(OwnedFolder, "remove", Mock(side_effect=Py4JError("denied")))
    assert store.prices.upsert(make_df(spark, [bar("A", jan(1), 1)])) == 1
    assert store.prices.read().count() == 1
    assert "Could not remove" in caplog.text


def test_batch_with_missing_price_column_is_rejected(spark, store, tmp_path):
    rows = [staged("A", jan(1), 1)]
    batch_df = make_df(spark, rows, STAGED_BARS).drop("adj_close")
    write_parquet(tmp_path / "staged_bars.parquet", rows, batch_df.schema)
    for operation in (conform_bars, store.prices.upsert):
        with pytest.raises(ValueError, match="adj_close"):
            operation(batch_df)
    with pytest.raises(ValueError, match="adj_close"):
        queries.conform_bars(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("bad", "column"), [("0", "close"), ("2", "volume"), ("2", "load_ts")]
)
def test_staged_file_with_missing_column_fails_batch_and_streaming_upserts(
    spark, store, tmp_path, bad, column
):
    store.prices.rewrite(make_df(spark, [bar("A", jan(1), 10)]))
    files_before = list_data_files(store.prices.path)
    rows = [staged("A", jan(1), None, volume=None)]
    snapshot = Snapshot(spark, str(tmp_path))
    write_parquet(tmp_path / "staged_bars.parquet" / "1.parquet", rows, STAGED_BARS)
    assert collect_sorted_rows(snapshot.staged_bars(), "close", "volume") == [
        (None, None)
    ]

    incomplete_schema = make_df(spark, rows, STAGED_BARS).drop(column).schema
    write_parquet(
        tmp_path / "staged_bars.parquet" / f"{bad}.parquet", rows, incomplete_schema
    )
    expected_error = f"{bad}.parquet lacks the columns: {column}"
    for query in (queries.conform_bars, upsert_prices):
        with pytest.raises(ValueError, match=expected_error):
            query(spark, snapshot.folder)
    with pytest.raises(Exception, match=expected_error):
        upsert_batches(
            store.prices, snapshot.stream("staged_bars"), f"{tmp_path}/state"
        )
    assert list_data_files(store.prices.path) == files_before


def test_upsert_rejects_directory_with_unpartitioned_files(spark, store):
    rows = [bar("A", jan(1), 1)]
    write_parquet(f"{store.prices.path}/flat.parquet", rows, PRICES)
    with pytest.raises(ValueError, match="not partitioned by year"):
        store.prices.upsert(make_df(spark, rows))
    assert list_data_files(store.prices.path) == {"flat.parquet"}


def test_adopt_seeds_only_empty_tables(spark, store):
    store.prices.rewrite(make_df(spark, [bar("A", jan(1), 1)]))
    prices_df = make_df(spark, [bar("B", jan(1), 1)])
    signals_df = make_df(spark, [{"symbol": "B", "as_of": jan(1)}], SIGNALS)
    store.adopt(prices_df, signals_df)
    with pytest.raises(ValueError, match="already has rows"):
        store.adopt(prices_df, signals_df)
    assert collect_sorted_rows(store.prices.read(), "symbol") == [("A",)]
    assert collect_sorted_rows(store.signals.read(), "symbol") == [("B",)]


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_uncommitted_edition_does_not_replace_current_edition(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        editions.get_current_edition_path(spark, path)
    editions.publish(spark.range(1), path)
    with pytest.raises(InterruptedError), editions.new_edition(
        spark, path
    ) as edition_dir:
        spark.range(2).write.parquet(edition_dir)
        raise InterruptedError
    assert editions.publish_if_absent(spark.range(9), path).count() == 1

    editions.publish(spark.range(3), path)
    assert (
        spark.read.parquet(editions.get_current_edition_path(spark, path)).count() == 3
    )


def make_stub_session(master, **conf):
    spark_context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = make_stub_session(
        "yarn", **{scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert scratch.shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_dir_falls_back_to_local_dir_only_in_local_mode():
    assert Path(scratch.shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.shared_folder(make_stub_session("yarn"))
