"""Helpers for building test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from candlewick import schemas
from candlewick.sources.snapshot import TABLE_SCHEMAS
from candlewick.sources.tables import KeyedTable

NAN = math.nan
NOW = datetime(2024, 1, 10, 22, 0, tzinfo=UTC)

ROUTES = [
    {"asset_class": "btc", "feed": "crypto_map", "priority": 1, "enabled": True},
    {"asset_class": "btc", "feed": "column_arrays", "priority": 2, "enabled": False},
    {"asset_class": "btc", "feed": "row_arrays", "priority": 3, "enabled": True},
    {"asset_class": "btc", "feed": "adjusted_csv", "priority": 4, "enabled": True},
    {"asset_class": "equity", "feed": "csv", "priority": 1, "enabled": True},
    {"asset_class": "equity", "feed": "adjusted_csv", "priority": 2, "enabled": True},
    {"asset_class": "equity", "feed": "equity_map", "priority": 3, "enabled": True},
]

_payload_ids = count(1)


def jan(day):
    """Return the given day of January 2024. Out-of-range days roll over into other months."""
    return date(2024, 1, 1) + timedelta(day - 1)


def at(day, hour=0, **offset):
    """Return a UTC timestamp on the given day of January 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day - 1, hours=hour, **offset)


def bar(symbol, day, close, **overrides):
    """Build a price row with all five prices set to ``close``."""
    prices = dict.fromkeys(schemas.PRICE_COLUMNS, close)
    return {
        "symbol": symbol,
        "date": day,
        **prices,
        "volume": 100,
        "load_ts": at(1),
        **overrides,
    }


def staged(symbol, day, close, **overrides):
    """Build a staged bar row with all five prices set to ``close``."""
    return bar(
        symbol,
        day,
        close,
        **{"batch_id": 1, "feed": "csv", "volume": "100", **overrides},
    )


def series(symbol, closes, start=1):
    """Build one bar per close on consecutive days."""
    return [
        bar(symbol, jan(start + offset), close) for offset, close in enumerate(closes)
    ]


def make_response(symbol, feed, body, **overrides):
    """Build a successful daily fetch response with a unique payload id."""
    return {
        "payload_id": next(_payload_ids),
        "symbol": symbol,
        "fetched_at": at(10, 21),
        "request_id": None,
        "feed": feed,
        "attempt": 1,
        "page": 0,
        "status": 200,
        "body": body,
        **overrides,
    }


def make_csv_body(closes):
    """Build a response body valid for both CSV feeds, from closes keyed by day of January."""
    lines = [f"{jan(day)}{f',{close}' * 5},100" for day, close in closes.items()]
    return "\n".join(["Date,Open,High,Low,Close,Adj Close,Volume", *lines])


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.PRICES):
    """Build a DataFrame from dictionaries. Missing keys become nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_symbol_df(spark, *symbols):
    return make_df(spark, [{"symbol": symbol} for symbol in symbols]).select("symbol")


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(folder, **tables):
    """Write a snapshot. Omitted tables are empty, except ``feed_routes``, which uses ``ROUTES``."""
    tables.setdefault("feed_routes", ROUTES)
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(folder) / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query against a snapshot and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, preserving timestamp time zones."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_row_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal in any order, within floating-point tolerance."""
    actual, expected = (
        (
            sorted(rows, key=_row_sort_key)
            if isinstance(rows, list)
            else collect_sorted_rows(rows)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have equal columns and rows, normalizing JSON records first."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_with_canonical_json(actual), _with_canonical_json(expected))


def list_data_files(path):
    """Return the relative paths of Parquet files under ``path``. Rewritten files get new names."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


@contextmanager
def unreadable(paths):
    """Temporarily overwrite the files with zeros so that reading them inside the block fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.read_bytes() == bytes(len(content))
        path.write_bytes(content)


def interrupt_before_merge(path):
    """Inject and expect a failure just before the job merges into the table at ``path``."""
    return _interrupt_merge(path, after_writing=False)


def interrupt_after_merge(path):
    """Inject and expect a failure just after the job merges into the table at ``path``."""
    return _interrupt_merge(path, after_writing=True)


@contextmanager
def _interrupt_merge(path, after_writing):
    original_merge = KeyedTable.merge

    def failing_merge(table, *args, **kwargs):
        if table.path != path or after_writing:
            original_merge(table, *args, **kwargs)
        if table.path == path:
            raise InterruptedError("stopped by the test")

    with patch.object(KeyedTable, "merge", failing_merge):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _get_column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _with_canonical_json(table):
    if "record" not in table.column_names:
        return table
    texts = [json.dumps(json.loads(text)) for text in table["record"].to_pylist()]
    return table.drop_columns("record").append_column(
        "record", pa.array(texts, pa.string())
    )


def _row_sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot misalign rows."""
    exact_values = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
