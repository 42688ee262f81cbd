"""Tests for models and approximate queries against brute-force results or holdout data."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from candlewick.analytics.queries import approx_return_quantiles
from candlewick.audits.queries import approx_staged_coverage
from candlewick.catalog import queries as all_queries
from candlewick.models import anomalies, clusters, ema, factor, queries, similarity
from candlewick.models.next_signal import held_out_signal_forecast
from candlewick.models.volatility import held_out_move_forecast
from candlewick.operators.bars import conform_bars
from candlewick.operators.queries import stored_bars
from candlewick.operators.signals import Lengths
from candlewick.schemas import DOUBLE, STAGED_BARS, STRING, build_schema
from candlewick.statements import has_statement, build_statement
from tests.brute_force import exponential_means
from tests.helpers import (
    NAN,
    assert_same_rows,
    bar,
    make_df,
    jan,
    collect_sorted_rows,
    run_sql,
    series,
    staged,
    write_tables,
)

CUTOFF = queries.HOLDOUT_START_DATE


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_signal_history(folder, sql):
    return run_sql(
        folder, f"WITH history AS ({build_statement('signal_history')}) {sql}"
    )


def make_price_path(ratios, start=100.0):
    return (start * np.cumprod([1.0, *ratios])).tolist()


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if not has_statement(name)]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert all_queries()[name](spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("lengths", [Lengths(1, 2), Lengths(20, 999_999)])
def test_ema_matches_recurrence_across_blocks(spark, lengths):
    rng = random.Random(7)
    closes = [
        None,
        *(rng.choice([NAN, None, 1e12, 9e4, *range(1, 9)]) for _ in range(20_000)),
    ]
    ema_df = ema.ema_crossover(make_df(spark, series("A", closes)), lengths)
    fast, slow = (
        exponential_means(closes, length) for length in (lengths.fast, lengths.slow)
    )
    expected = [(jan(day), *pair) for day, pair in enumerate(zip(fast, slow), 1)]
    assert_same_rows(ema_df.select("as_of", "fast_ema", "slow_ema"), expected)


def test_approx_return_quantiles_are_within_rank_tolerance(spark, folder):
    sql = "SELECT date_trunc('month', date)::DATE, list(ratio - 1 ORDER BY ratio) FROM history"
    returns_by_month = dict(
        collect_sorted_rows(
            query_signal_history(folder, f"{sql} WHERE ratio IS NOT NULL GROUP BY 1")
        )
    )
    estimates = collect_sorted_rows(approx_return_quantiles(spark, folder))
    assert [row[:2] for row in estimates] == [
        (month, len(returns)) for month, returns in returns_by_month.items()
    ]
    for month, count, *values in estimates:
        for quantile, value in zip((0.01, 0.05, 0.5, 0.95, 0.99), values):
            low = np.floor((quantile - 0.001) * count) - 1
            high = np.ceil((quantile + 0.001) * count)
            assert value in returns_by_month[month][max(int(low), 0) : int(high) + 1]


def test_coverage_estimates_are_within_two_percent(spark, folder):
    exact = run_sql(
        folder,
        """SELECT feed, coalesce(day, 'all'), count(*), count(DISTINCT upper(symbol)),
                  count(DISTINCT (upper(symbol), date))
           FROM (SELECT *, (load_ts AT TIME ZONE 'UTC')::DATE::VARCHAR AS day FROM staged_bars)
           WHERE date IS NOT NULL GROUP BY feed, ROLLUP (day)""",
    )
    estimates = collect_sorted_rows(approx_staged_coverage(spark, folder))
    for estimate, expected in zip(estimates, collect_sorted_rows(exact), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.02)


def assert_is_leading_singular_vector(spark, folder):
    returns = query_signal_history(
        folder, "SELECT symbol, date, ratio FROM history WHERE ratio > 0"
    )
    ratios = returns.to_pandas().pivot(index="date", columns="symbol", values="ratio")
    matrix = (ratios - 1).clip(-0.1, 0.1).fillna(0).to_numpy()
    symbols, day_counts, loadings = zip(
        *collect_sorted_rows(queries.market_factor(spark, folder))
    )

    assert dict(zip(symbols, day_counts)) == ratios.count().to_dict()
    assert np.linalg.norm(loadings) == pytest.approx(1, abs=1e-9) and sum(loadings) >= 0
    assert (
        np.linalg.norm(matrix @ loadings) ** 2
        >= 0.99999 * np.linalg.norm(matrix, 2) ** 2
    )


def test_market_factor_matches_full_svd(spark, folder):
    assert_is_leading_singular_vector(spark, folder)


def test_market_factor_converges_without_dominant_component(spark, tmp_path):
    noise = np.random.default_rng(1).normal(1, 0.02, (60, 80))
    bars = [
        row
        for i, ratios in enumerate(noise)
        for row in series(f"S{i}", make_price_path(ratios))
    ]
    assert_is_leading_singular_vector(spark, write_tables(tmp_path, stored_prices=bars))


def test_constant_prices_have_equal_factor_loadings(spark):
    bars = [row for symbol in "ABCD" for row in series(symbol, [5, 5, 5])]
    assert (
        collect_sorted_rows(
            factor.market_factor(make_df(spark, bars)), "days", "loading"
        )
        == [(2, 0.5)] * 4
    )


def test_similar_symbols_has_full_precision_and_high_recall(spark):
    rng, ratios_by_symbol = random.Random(9), {}
    for group in range(12):
        base_ratios = rng.choices([0.5, 2.0], k=120)
        for member, num_changes in enumerate([0, 0, 0, 5, 11, 13, 16]):
            ratios = ratios_by_symbol[f"F{group:02}M{member}"] = base_ratios.copy()
            for day in rng.sample(range(120), num_changes):
                ratios[day] = rng.choice([1 / base_ratios[day]] * 5 + [1.0])
    ratios_by_symbol["SHORT"] = ratios_by_symbol["SHORTER"] = [2.0, 0.5] * 29
    bars = [
        row
        for symbol, ratios in ratios_by_symbol.items()
        for row in series(symbol, [*make_price_path(ratios), NAN, None])
    ]

    move_sets = {
        symbol: {move for move in enumerate(ratios) if move[1] != 1}
        for symbol, ratios in ratios_by_symbol.items()
    }
    pairs = combinations(
        [symbol for symbol in move_sets if len(move_sets[symbol]) >= 60], 2
    )
    jaccard_scores = [
        (a, b, len(move_sets[a] & move_sets[b]) / len(move_sets[a] | move_sets[b]))
        for a, b in pairs
    ]
    expected = {pair for pair in jaccard_scores if pair[2] >= 0.8}

    actual = collect_sorted_rows(similarity.similar_symbols(make_df(spark, bars)))
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.97 * len(expected) > 100


def test_default_lsh_bands_bound_false_negative_and_false_positive_rates():
    threshold, _, num_bands, band_size = similarity.similar_symbols.__defaults__
    assert (1 - threshold**band_size) ** num_bands <= 0.005
    assert num_bands * 0.4**band_size <= 1e-4


def test_signal_forecast_beats_persistence_baseline(spark, folder):
    forecasts = queries.next_signal_classifier(spark, folder).toArrow()
    sql = "SELECT symbol, date, signal, lead(signal) OVER (PARTITION BY symbol ORDER BY date)"
    expected = query_signal_history(
        folder, f"{sql} FROM history WHERE date >= '{CUTOFF}'"
    )
    assert_same_rows(forecasts.drop_columns("p_buy"), expected)

    assert forecasts.to_pandas().p_buy.between(0, 1).all()
    labeled_pdf = forecasts.to_pandas().dropna()
    brier_score = ((labeled_pdf.p_buy - (labeled_pdf.actual == "BUY")) ** 2).mean()
    assert brier_score < 0.9 * (labeled_pdf.signal != labeled_pdf.actual).mean()


def test_volatility_forecast_beats_median_baseline(spark, sample_folder):
    forecasts = queries.volatility_forecast(spark, sample_folder).toArrow()
    sql = "SELECT symbol, date, abs(ln(lead(ratio) OVER (PARTITION BY symbol ORDER BY date)))"
    expected = query_signal_history(
        sample_folder, f"{sql} FROM history WHERE date >= '{CUTOFF}'"
    )
    assert_same_rows(forecasts.drop_columns("forecast"), expected)

    sql = f"SELECT median(abs(ln(ratio))) FROM history WHERE date < '{CUTOFF}'"
    [(median,)] = collect_sorted_rows(query_signal_history(sample_folder, sql))
    assert forecasts.to_pandas().forecast.between(0, np.inf, inclusive="left").all()
    labeled_pdf = forecasts.to_pandas().dropna()
    assert (labeled_pdf.forecast - labeled_pdf.actual).abs().mean() < (
        median - labeled_pdf.actual
    ).abs().mean()


def test_volatility_forecast_recovers_per_symbol_level_despite_bad_prices(spark):
    rng = np.random.default_rng(2)
    volatilities = {"CALM": 0.005, "USUAL": 0.02, "WILD": 0.06}
    bars = []
    for symbol, sigma in volatilities.items():
        closes = make_price_path(rng.lognormal(0, sigma, 900))
        closes[100:104] = [None, NAN, 0.0, 1e9]
        bars += series(symbol, closes)
    forecasts_df = held_out_move_forecast(make_df(spark, bars), jan(600))
    mean_forecasts = dict(
        collect_sorted_rows(forecasts_df.groupBy("symbol").avg("forecast"))
    )
    median_abs_returns = {
        symbol: NormalDist(0, sigma).inv_cdf(0.75)
        for symbol, sigma in volatilities.items()
    }
    assert mean_forecasts == pytest.approx(median_abs_returns, rel=0.15)


@pytest.mark.parametrize("forecast", [held_out_signal_forecast, held_out_move_forecast])
def test_forecasts_have_no_lookahead_bias(spark, awkward_folder, forecast):
    bars_df = stored_bars(spark, awkward_folder)
    end_date = CUTOFF + timedelta(40)
    full_rows = collect_sorted_rows(forecast(bars_df, CUTOFF).drop("actual"))
    truncated_rows = collect_sorted_rows(
        forecast(bars_df.where(col("date") < end_date), CUTOFF).drop("actual")
    )
    assert truncated_rows and all(
        np.isfinite(row[-1]) and row[-1] >= 0 for row in full_rows
    )
    full_history_forecasts = [row[-1] for row in full_rows if row[1] < end_date]
    assert full_history_forecasts == pytest.approx([row[-1] for row in truncated_rows])


@pytest.mark.parametrize("forecast", [held_out_signal_forecast, held_out_move_forecast])
def test_forecasts_handle_degenerate_training_data(spark, forecast):
    bars_df = make_df(
        spark, series("FLAT", [5] * 9) + series("BAD", [None, NAN, 0, -1], start=5)
    )
    values = [row[-1] for row in collect_sorted_rows(forecast(bars_df, jan(7)))]
    assert len(values) == 5 and all(0 <= value <= 1 for value in values)


def test_clusters_are_compact_and_converged(spark, sample_folder):
    clustered = queries.symbol_clusters(spark, sample_folder).toArrow()
    sql = """SELECT symbol, median(abs(ratio - 1)), avg((signal = 'BUY')::INT),
                    count(*) FILTER (signal <> previous_signal) / count(*)
             FROM history GROUP BY symbol HAVING count(ratio) >= 60"""
    assert_same_rows(
        clustered.drop_columns("cluster"), query_signal_history(sample_folder, sql)
    )

    clustered_pdf = clustered.to_pandas()
    points = clustered_pdf[list(clusters.FEATURES)].apply(
        lambda column: column / column.std(ddof=0)
    )
    centroids = points.groupby(clustered_pdf.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.typical_move.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.95
    assert (
        distances[clustered_pdf.index, clustered_pdf.cluster].sum() <= 0.6 * points.size
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    typical_moves = [0.1] * 50 + [0.1 + 10.0**-power for power in range(1, distinct)]
    rows = [
        {"symbol": str(i), "typical_move": move, "buy_share": 0.3, "switch_rate": 0.0}
        for i, move in enumerate(typical_moves)
    ]
    schema = build_schema(symbol=STRING, **dict.fromkeys(clusters.FEATURES, DOUBLE))
    clustered_df = clusters.cluster_symbols(make_df(spark, rows, schema))
    assert set(collect_sorted_rows(clustered_df, "cluster", "typical_move")) == set(
        enumerate(sorted(set(typical_moves)))
    )


def test_injected_anomalies_are_quarantined_and_valid_bars_pass(spark):
    rng = np.random.default_rng(5)
    stored_rows = []
    batch_rows = []
    for symbol, sigma in {"CALM": 0.004, "WILD": 0.06, "NEW": 0.02}.items():
        for row in series(symbol, make_price_path(rng.normal(1, sigma, 160))):
            row |= {
                "high": row["close"] * (1 + sigma),
                "volume": int(rng.lognormal(9, 0.3)),
            }
            (
                stored_rows
                if row["date"] <= jan(120) and symbol != "NEW"
                else batch_rows
            ).append(row)
    low_vol_bar = batch_rows[20]
    high_vol_bar = batch_rows[61]

    def scale_bar(
        row, multiplier, columns=("open", "high", "low", "close", "adj_close")
    ):
        return row | {name: row[name] * multiplier for name in columns}

    anomalies_by_reason = {
        "price_jump": [scale_bar(low_vol_bar, 1.3), scale_bar(high_vol_bar, 0.1)],
        "wide_range": [scale_bar(low_vol_bar, 2, ["high"])],
        "odd_volume": [scale_bar(low_vol_bar, 1000, ["volume"])],
        "bad_range": [scale_bar(low_vol_bar, 2, ["low"])],
        "bad_price": [
            low_vol_bar | {"close": NAN},
            low_vol_bar | {"open": None},
            scale_bar(low_vol_bar, 0),
        ],
        "negative_volume": [low_vol_bar | {"volume": -1}],
        "undated": [bar("CALM", None, 1)],
    }
    valid_rows = [
        scale_bar(high_vol_bar, 1.3),
        scale_bar(low_vol_bar, 0.5, ["open", "high", "low", "close"]),
        *batch_rows,
    ]
    anomalous_rows = [row for rows in anomalies_by_reason.values() for row in rows]
    scores_df = anomalies.anomaly_scores(
        make_df(spark, stored_rows), make_df(spark, valid_rows + anomalous_rows)
    )

    outcome_counts = defaultdict(int)
    for is_quarantined, reason in collect_sorted_rows(scores_df, "hold_back", "reason"):
        outcome_counts[reason if is_quarantined else "passed"] += 1
    assert outcome_counts == {"passed": len(valid_rows)} | {
        name: len(rows) for name, rows in anomalies_by_reason.items()
    }


def test_level_shift_is_quarantined_until_confirmed_by_another_batch_or_feed(spark):
    closes = make_price_path(np.random.default_rng(6).normal(1, 0.008, 150))

    def make_batch(symbol, days, multiplier, batch_id=1, feed="csv"):
        return [
            staged(
                symbol,
                jan(day),
                closes[day - 1] * multiplier,
                batch_id=batch_id,
                feed=feed,
            )
            for day in days
        ]

    new_days = range(121, 151)
    staged_rows = [
        *make_batch("WRONG", new_days, 100),
        *make_batch("RESENT", new_days, 100),
        *make_batch("RESENT", new_days, 100, batch_id=2),
        *make_batch("LONE", [121], 1.4),
        *make_batch("TWO_DAYS", [121], 1.4),
        *make_batch("TWO_DAYS", [122], 1.4, batch_id=2),
        *make_batch("TWO_FEEDS", [121], 1.4),
        *make_batch("TWO_FEEDS", [121], 1.4, batch_id=2, feed="equity_map"),
        *make_batch("RECOVERS", new_days[:10], 100),
        *make_batch("RECOVERS", new_days[10:], 1, batch_id=2),
    ]
    symbols = {row["symbol"] for row in staged_rows}
    stored_rows = [row for symbol in symbols for row in series(symbol, closes[:120])]
    incoming_df = conform_bars(
        make_df(spark, staged_rows, STAGED_BARS), "batch_id", "feed"
    )
    quarantined_df = anomalies.anomaly_scores(
        make_df(spark, stored_rows), incoming_df
    ).where("hold_back")
    counts = dict(collect_sorted_rows(quarantined_df.groupBy("symbol").count()))
    assert counts == {"WRONG": 30, "RESENT": 60, "LONE": 1, "RECOVERS": 10}


def test_every_staged_row_gets_a_finite_score(spark, folder):
    scores_pdf = queries.bar_anomaly_scores(spark, folder).toArrow().to_pandas()
    assert [(len(scores_pdf),)] == collect_sorted_rows(
        run_sql(folder, "SELECT count(*) FROM staged_bars")
    )
    assert scores_pdf.score.between(0, anomalies.MAX_SCORE).all()
