"""Forecast the size of a symbol's next move, defined as its absolute log return."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from candlewick.functions.numbers import clamp
from candlewick.operators.bars import date_window, cumulative_window, with_price_ratio
from candlewick.schemas import BAR_KEY
from candlewick.scratch import checkpoint

# Weekly, monthly and yearly lookback windows in bars, as in Corsi's HAR model (2009).
HORIZONS = (5, 21, 252)

# Cap moves in features and labels so that a bad price is not mistaken for high volatility.
MOVE_CAP = 0.15


@dataclass(frozen=True)
class VolatilityModel:
    """HAR model with one weight per horizon and a ``fallback`` for symbols with no returns yet."""

    weights: tuple[float, ...]
    fallback: float

    @classmethod
    def fit(cls, bars: DataFrame) -> Self:
        """Fit the horizon weights by least squares, then rescale them to predict the median move.

        The median minimizes the absolute forecast error.
        """
        actual = col("actual")
        examples = checkpoint(
            _with_horizon_means(bars).select("levels", actual).dropna()
        )
        training = examples.filter(array_max("levels") > 0).select(
            array_to_vector("levels").alias("features"),
            clamp(actual, 0.0, MOVE_CAP).alias("label"),
        )
        weights = (1 / len(HORIZONS),) * len(HORIZONS)
        if not training.filter(col("label") > 0).isEmpty():
            estimator = LinearRegression(solver="normal", fitIntercept=False)
            weights = tuple(map(float, estimator.fit(training).coefficients))
        actual_to_forecast = try_divide(actual, _weighted_forecast(weights))
        medians = [
            percentile_approx(column, 0.5) for column in (actual_to_forecast, actual)
        ]
        scale, fallback = examples.agg(*medians).first()
        scale = 1.0 if scale is None else scale
        return cls(tuple(weight * scale for weight in weights), fallback or 0.0)

    def predict(self, bars: DataFrame) -> DataFrame:
        """Return each bar's ``actual`` next move and its ``forecast``, which has no look-ahead."""
        has_history = col("levels").isNotNull()
        forecast = when(has_history, _weighted_forecast(self.weights)).otherwise(
            self.fallback
        )
        return _with_horizon_means(bars).select(
            *BAR_KEY, "actual", forecast.alias("forecast")
        )


def held_out_move_forecast(bars: DataFrame, cutoff: date) -> DataFrame:
    """Fit on bars before ``cutoff`` and predict for bars on or after it."""
    model = VolatilityModel.fit(bars.filter(col("date") < cutoff))
    return model.predict(bars).filter(col("date") >= cutoff)


def _weighted_forecast(weights: tuple[float, ...]) -> Column:
    terms = [weight * col("levels")[i] for i, weight in enumerate(weights)]
    return greatest(sum(terms), lit(0.0))


def _with_horizon_means(bars: DataFrame) -> DataFrame:
    """Add ``actual`` and ``levels``, the mean move per horizon (null before the first return)."""
    window = date_window()
    running_total = col("total")
    running_count = col("moves")
    capped_move = clamp(col("move"), 0.0, MOVE_CAP)
    cumulative = (
        with_price_ratio(bars)
        .withColumn("move", F.abs(log("ratio")))
        .withColumns(
            {
                "actual": lead("move").over(window),
                "total": coalesce(
                    F.sum(capped_move).over(cumulative_window(window)), lit(0.0)
                ),
                "moves": count("move").over(cumulative_window(window)),
            }
        )
    )

    def rolling_mean(horizon: int) -> Column:
        rolling_total = running_total - lag(running_total, horizon, 0.0).over(window)
        rolling_count = running_count - lag(running_count, horizon, 0).over(window)
        return coalesce(
            try_divide(rolling_total, rolling_count),
            try_divide(running_total, running_count),
        )

    return cumulative.withColumn(
        "levels", when(running_count > 0, array(*map(rolling_mean, HORIZONS)))
    )
