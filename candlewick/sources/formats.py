"""Response body formats for the six price feeds.

A format only splits a body into records of string cells: date, open, high, low, close, adjusted
close and volume. :mod:`candlewick.sources.decoding` handles type conversion for all formats. To
support another feed, add an entry to ``FORMATS``.
"""

from dataclasses import dataclass
from typing import ClassVar, Protocol

from candlewick.functions import json_values as json
from candlewick.functions.dates import MILLIS_PER_DAY, SECONDS_PER_DAY
from candlewick.functions.sql_text import let, literal
from candlewick.schemas import BAR_VALUES


class FeedFormat(Protocol):
    """Describes how to extract bar records from a feed's response body.

    ``is_json``: ``records`` receives the parsed JSON document instead of the raw body.
    ``needs_all_numbers``: an invalid number rejects the whole record instead of becoming null.
    ``epoch_units``: units per day if the date is an epoch timestamp; ``None`` for a date string.
    """

    is_json: ClassVar[bool]
    needs_all_numbers: ClassVar[bool]
    epoch_units: ClassVar[int | None]

    def records(self, body: str) -> str:
        """Build SQL for an array of :func:`record`; null if the body does not match this format."""


def record(cells: str, key: str = "NULL", source: str = "NULL") -> str:
    """Build SQL for a record. ``cells`` is null if malformed; the rest is quarantine metadata."""
    return f"struct({cells} AS cells, string({key}) AS record_key, string({source}) AS source)"


@dataclass(frozen=True)
class FieldNames:
    """A feed's field names for the bar values. The adjusted close falls back to the close."""

    open: str
    high: str
    low: str
    close: str
    volume: str
    adj_close: str | None = None


@dataclass(frozen=True)
class CsvFormat:
    """Unquoted CSV with a header row. Columns may appear in any order.

    If ``date_name`` is not set, the first field is the date regardless of its name. Extra header
    rows need no special handling, because they have no valid date.
    """

    date_name: str | None
    names: FieldNames

    is_json: ClassVar[bool] = False
    needs_all_numbers: ClassVar[bool] = False
    epoch_units: ClassVar[int | None] = None

    def records(self, body: str) -> str:
        """Build SQL for one record per line after the header; null if a column is missing."""
        source_cols = [
            getattr(self.names, col_name) or self.names.close for col_name in BAR_VALUES
        ]
        positions = [
            f"int(array_position(header, {literal(name)})) - 1" if name else "0"
            for name in (self.date_name, *source_cols)
        ]
        rows_sql = "transform(slice(lines, 2, size(lines)), line -> split(line, ','))"
        record_sql = record("transform(places, place -> get(fields, place))")
        return let(
            f"if(array_min(places) >= 0, transform({rows_sql}, fields -> {record_sql}), NULL)",
            lines=rf"split(replace({body}, '\r\n', '\n'), '\n')",
            header="split(lines[0], ',')",
            places=f"array({', '.join(positions)})",
        )


@dataclass(frozen=True)
class ColumnArraysFormat:
    """A JSON object with status ``s`` and parallel arrays ``t, o, h, l, c`` and optional ``v``."""

    is_json: ClassVar[bool] = True
    needs_all_numbers: ClassVar[bool] = False
    epoch_units: ClassVar[int | None] = SECONDS_PER_DAY

    def records(self, body: str) -> str:
        """Build SQL for one record per index, if the status is "ok" and array lengths match."""
        required_arrays = (
            "array(candles.t, candles.o, candles.h, candles.l, candles.c, candles.c)"
        )
        optional_arrays = f"filter(array(candles.v), part -> part != '{json.ABSENT}')"
        is_ok = f"{json.string_content('candles.s')} = 'ok'"
        lengths_match = (
            "forall(series, part -> array_size(part) = array_size(series[0]))"
        )
        record_sql = record(
            f"transform(series, part -> {json.null_if_string('part[place]')})"
        )
        return let(
            f"if({is_ok} AND {lengths_match}, transform(series[0], (moment, place) -> {record_sql}), NULL)",
            candles=json.members(
                body, {key: key for key in ("s", "t", "o", "h", "l", "c", "v")}
            ),
            series=f"transform(concat({required_arrays}, {optional_arrays}), part -> {json.items('part')})",
        )


@dataclass(frozen=True)
class DateMapFormat:
    """A JSON object that maps each date to an object of named fields, under the key ``series``.

    A missing adjusted close falls back to the close. Any other missing field defaults to
    ``absent``. With ``absent=None`` the record is dropped instead, so that a field renamed upstream
    cannot load as zero prices.
    """

    series: str
    names: FieldNames
    absent: float | None = 0.0

    is_json: ClassVar[bool] = True
    needs_all_numbers: ClassVar[bool] = True
    epoch_units: ClassVar[int | None] = None

    def records(self, body: str) -> str:
        """Build SQL for one record per distinct key in the series."""
        json_keys = {
            col_name: json_key
            for col_name, json_key in vars(self.names).items()
            if json_key
        }
        cells_sql = f"if(fields IS NULL, NULL, array(day, {', '.join(map(self._cell, BAR_VALUES))}))"
        record_sql = let(
            record(cells_sql, "day", "entry.value"),
            day=json.string_content("entry.name"),
            fields=json.members("entry.value", json_keys),
        )
        return f"transform({json.get_object_entries(body, self.series)}, entry -> {record_sql})"

    def _cell(self, col_name: str) -> str:
        fallback = "NULL" if self.absent is None else literal(str(self.absent))
        if col_name == "adj_close":
            fallback = self._cell("close")
        if not getattr(self.names, col_name):
            return fallback
        return f"if(fields.{col_name} = '{json.ABSENT}', {fallback}, fields.{col_name})"


@dataclass(frozen=True)
class RowArraysFormat:
    """A JSON array of ``[open time, open, high, low, close, volume, ...]`` records."""

    is_json: ClassVar[bool] = True
    needs_all_numbers: ClassVar[bool] = True
    epoch_units: ClassVar[int | None] = MILLIS_PER_DAY

    def records(self, body: str) -> str:
        """Build SQL for one record per array element."""
        projection_sql = (
            "array(item[0], item[1], item[2], item[3], item[4], item[4], item[5])"
        )
        cells_sql = let(
            f"if(array_size(item) >= 6, {projection_sql}, NULL)",
            item=json.items("element"),
        )
        record_sql = record(cells_sql, "place", "element")
        return f"transform({json.items(body)}, (element, place) -> {record_sql})"


# Supported feeds, with the format and source field names of each.
FORMATS: dict[str, FeedFormat] = {
    "csv": CsvFormat("Date", FieldNames("Open", "High", "Low", "Close", "Volume")),
    "adjusted_csv": CsvFormat(
        None,
        FieldNames(
            "Open", "High", "Low", "Close", adj_close="Adj Close", volume="Volume"
        ),
    ),
    "column_arrays": ColumnArraysFormat(),
    "crypto_map": DateMapFormat(
        "Time Series (Digital Currency Daily)",
        FieldNames(
            open="1a. open (USD)",
            high="2a. high (USD)",
            low="3a. low (USD)",
            close="4a. close (USD)",
            volume="5. volume",
        ),
    ),
    "equity_map": DateMapFormat(
        "Time Series (Daily)",
        FieldNames(
            open="1. open",
            high="2. high",
            low="3. low",
            close="4. close",
            adj_close="5. adjusted close",
            volume="6. volume",
        ),
    ),
    "row_arrays": RowArraysFormat(),
}
