"""Edge-case tests for column expressions."""

import json
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, expr, lit

from candlewick.functions import json_values
from candlewick.functions.dates import (
    MILLIS_PER_DAY,
    as_utc,
    epoch_date,
    parse_date,
    utc_date,
)
from candlewick.functions.symbols import clean_symbol, slug
from candlewick.operators.bars import coerce_volume
from candlewick.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from tests.helpers import at, make_df, jan, collect_sorted_rows


def evaluate(spark, expression, inputs, data_type=STRING):
    rows = [{"number": i, "value": value} for i, value in enumerate(inputs)]
    input_df = make_df(spark, rows, build_schema(number=INT, value=data_type))
    results = collect_sorted_rows(
        input_df.select("number", expression(col("value")).alias("result"))
    )
    return dict(zip(inputs, [result for _, result in results]))


def test_coerce_volume_rounds_half_to_even_and_nulls_invalid_values(spark):
    expected = {
        "0.5": 0,
        "1.5": 2,
        "2.5": 2,
        "-2.5": -2,
        "1e3": 1000,
        " +7 ": 7,
        "5.": 5,
        ".6": 1,
    }
    expected[str(-(2**63))] = -(2**63)
    invalid = [
        None,
        "",
        "abc",
        "1,250",
        "NaN",
        "Infinity",
        "1e30",
        str(2**63),
        "1d",
        "7\n",
        "\t7",
    ]
    expected |= dict.fromkeys(invalid)
    rows = [{"raw": text, "volume": text} for text in expected]
    volumes_df = coerce_volume(
        make_df(spark, rows, build_schema(raw=STRING, volume=STRING))
    )
    assert dict(collect_sorted_rows(volumes_df)) == expected


def test_parse_date_requires_valid_zero_padded_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "2024-1-05",
        "2024-01",
        "2024-01-05T00",
        "2024-01-05\n",
        "0000-01-01",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, parse_date, list(expected)) == expected


def test_parse_date_optionally_accepts_unpadded_dates(spark):
    expected = {
        "2024-1-5": jan(5),
        "24-1-5": None,
        "2024-001-5": None,
        " 2024-1-5": None,
    }
    assert (
        evaluate(spark, lambda text: parse_date(text, padded=False), list(expected))
        == expected
    )


def test_epoch_date_converts_millis_to_utc_date(spark):
    max_millis = 253_402_300_799_999
    expected = {
        1_704_153_600_000: jan(2),
        1_704_153_599_999: jan(1),
        -1: date(1969, 12, 31),
    }
    expected |= {
        max_millis: date.max,
        max_millis + 1: None,
        2**63 - 1: None,
        -(2**63): None,
    }
    actual = evaluate(
        spark, lambda ms: epoch_date(ms, lit(MILLIS_PER_DAY)), list(expected), LONG
    )
    assert actual == expected


def test_utc_date_converts_timestamps(spark):
    expected = {at(2): jan(2), at(2, microseconds=-1): jan(1)}
    expected[datetime(1969, 12, 31, 23, tzinfo=UTC)] = date(1969, 12, 31)
    assert evaluate(spark, utc_date, list(expected), TIMESTAMP) == expected


def test_as_utc_treats_naive_datetime_as_utc():
    assert as_utc(datetime(2024, 1, 2, 3)) == at(2, 3)
    assert as_utc(datetime.fromisoformat("2024-01-01T22:00-05:00")).date() == jan(2)


def test_clean_symbol_trims_whitespace_and_uppercases(spark):
    expected = {
        "\u00a0\taaa\r\n": "AAA",
        "a b": "A B",
        "öñé": "ÖÑÉ",
        "straße": "STRASSE",
        " ": "",
    }
    assert evaluate(spark, clean_symbol, list(expected)) == expected


def test_slug_only_lowercases_and_replaces_dashes(spark):
    expected = {"BTC-USD": "btc_usd", "A-B-C.Q": "a_b_c.q"}
    assert evaluate(spark, slug, list(expected)) == expected


def test_parses_only_standard_json(spark):
    valid = [
        "{}",
        " [1] \n",
        "null",
        "1",
        '"text"',
        '{"a": 1, "a": 2}',
        '["end"]',
        r'["\"", "\\"]',
    ]
    # Synthetic malformed bodies, several of which Spark's built-in JSON functions accept.
    invalid = [
        " ",
        "{} x",
        "[1]]",
        "[1] [2]",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        "[1,]",
        "1,2",
        '["a',
    ]
    invalid += ['1,"end"]', '["a\tb"]', "{a: 1}", "[1] // note", "\ufeff{}"]
    parsed = evaluate(
        spark, lambda _: expr(json_values.parse("value")), valid + invalid
    )
    assert [text for text, value in parsed.items() if value is not None] == valid


def test_json_values_round_trip(spark):
    values = [
        None,
        True,
        1.5,
        "1",
        "",
        " ",
        "[]",
        'a" b"',
        "é\n",
        {'k"': ['" ', {"x": None}]},
    ]
    documents = [json.dumps([value]) for value in values]
    first_item_sql = f"{json_values.items(json_values.parse('value'))}[0]"
    serialized = evaluate(
        spark, lambda _: expr(json_values.to_json_text(first_item_sql)), documents
    )
    assert [json.loads(text) for text in serialized.values()] == values
