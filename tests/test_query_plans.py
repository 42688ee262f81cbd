"""Regression tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import assert_true, col

from candlewick.analytics.queries import top_movers
from candlewick.catalog import queries
from candlewick.operators import fetches
from candlewick.operators.queries import concat_pages
from candlewick.operators.queries import ma_crossover as stored_crossover
from candlewick.operators.signal_updates import compute_pending_signals
from candlewick.operators.signals import DEFAULT_LENGTHS, ma_crossover
from candlewick.sources.queries import bars_from_row_arrays
from candlewick.sources.snapshot import Snapshot
from tests.helpers import (
    NOW,
    at,
    bar,
    make_csv_body,
    jan,
    make_response,
    collect_sorted_rows,
    write_tables,
)

# Queries that require only a single shuffle.
PER_SYMBOL_QUERIES = [
    "ma_crossover",
    "batch_crossover",
    "crossover_events",
    "signal_regimes",
    "prediction_accuracy",
    "adjusted_signal_conflicts",
    "crossover_backtest",
    "window_length_sweep",
    "walk_forward_lengths",
    "period_bars",
    "returns_and_volatility",
    "technical_indicators",
    "max_drawdown",
    "yearly_range",
    "calendar_aligned_closes",
    "unfinished_bar_ranges",
    "price_spikes",
    "split_events",
    "ema_crossover",
    "next_return_regression",
]


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_shuffle_exchanges(plan_text):
    return re.findall(r"\bExchange (\w+)", plan_text)


@pytest.mark.parametrize("name", PER_SYMBOL_QUERIES)
def test_per_symbol_query_uses_one_scan_and_one_shuffle(
    spark, awkward_folder, plan, name
):
    plan_text = plan(queries()[name](spark, awkward_folder))
    assert find_shuffle_exchanges(plan_text) == ["hashpartitioning"]
    assert plan_text.count("FileScan") == 1
    assert not re.search("Join|Python|Arrow", plan_text)


def test_quality_audit_partially_aggregates_before_shuffle(spark, awkward_folder, plan):
    plan_text = plan(queries()["bar_quality_audit"](spark, awkward_folder))
    assert find_shuffle_exchanges(plan_text) == ["hashpartitioning"] * 2
    assert "partial_count" in plan_text.rpartition("Exchange")[2]
    assert plan_text.count("FileScan") == 1


def test_skewed_symbol_is_preaggregated_before_shuffle_by_symbol(spark, tmp_path, plan):
    versions = [
        bar("HOT", jan(n % 3), n, load_ts=at(1, seconds=n)) for n in range(15_000)
    ]
    folder = write_tables(tmp_path, stored_prices=[*versions, bar("COLD", jan(1), 1)])
    signals_df = stored_crossover(spark, folder, fast=1)

    *_, pre_shuffle_plan = plan(signals_df).split("Exchange")
    assert "partial_max" in pre_shuffle_plan and "= HOT" in pre_shuffle_plan
    assert collect_sorted_rows(signals_df, "fast_ma") == [
        (1,),
        (14_997,),
        (14_998,),
        (14_999,),
    ]


def test_signals_from_keyed_table_use_one_shuffle(spark, awkward_folder, plan):
    snapshot = Snapshot(spark, awkward_folder)
    prices_df = snapshot.stored_prices()
    signals_df = snapshot.stored_signals()
    assert len(find_shuffle_exchanges(plan(ma_crossover(prices_df)))) == 1
    flagged_df = prices_df.withColumn("renew", prices_df.date >= jan(1))
    assert (
        len(
            find_shuffle_exchanges(
                plan(
                    compute_pending_signals(
                        flagged_df, signals_df, DEFAULT_LENGTHS, NOW
                    )
                )
            )
        )
        == 1
    )


def test_crossover_prunes_unused_columns(spark, awkward_folder, plan):
    plan_text = plan(stored_crossover(spark, awkward_folder), "formatted")
    assert "adj_close" not in plan_text and "volume" not in plan_text


def test_decoder_pushes_down_filters_and_parses_each_json_level_once(
    spark, awkward_folder, plan
):
    plan_text = plan(bars_from_row_arrays(spark, awkward_folder), "formatted")
    assert "EqualTo(feed,row_arrays)" in plan_text and "(status,200)" in plan_text
    assert plan_text.count("from_json(") == 3


def test_all_feeds_are_decoded_in_one_pass(spark, awkward_folder, plan):
    assert plan(concat_pages(spark, awkward_folder)).count("Generate inline") == 1


def test_single_page_fetch_skips_failed_page_check(spark, tmp_path, monkeypatch):
    pages = [
        make_response("A", "csv", make_csv_body({page + 1: 1}), page=page)
        for page in (0, 1)
    ]
    folder = write_tables(
        tmp_path, payloads=[*pages, make_response("B", "csv", make_csv_body({1: 1}))]
    )
    raises_for_b = assert_true(col("symbol") == "A").isNotNull()
    monkeypatch.setattr(fetches, "has_failed", lambda _: raises_for_b)
    assert concat_pages(spark, folder).count() == 3


def test_top_movers_applies_partial_limit_before_shuffle_by_date(
    spark, awkward_folder, plan
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(top_movers(spark, awkward_folder))
    )
