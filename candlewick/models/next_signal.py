"""Forecast the next bar's signal, for use where the stored label would cause look-ahead bias.

The only unknown in the next two moving averages is the next close. The key feature is therefore
*headroom*: how far the close could fall, in units of the symbol's typical move, before the next
signal became SELL. It is negative if the close would have to rise. A single logistic regression,
shared by all symbols, maps headroom to a probability.
"""

import math
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    last,
    lead,
    lit,
    rint,
    when,
)

from candlewick.functions.means import Mean, is_averageable
from candlewick.functions.numbers import clamp
from candlewick.operators.bars import date_window, cumulative_window
from candlewick.operators.signals import (
    BUY,
    DEFAULT_LENGTHS,
    FAST_MEAN,
    SLOW_MEAN,
    Lengths,
    to_signal,
    with_trailing_means,
)
from candlewick.scratch import checkpoint

# Each limit yields one clipped headroom feature, which lets the log-odds flatten in the fat tails.
_HEADROOM_LIMITS = (1.5, 4.0, 12.0)
_HEADROOM_STEP = 0.05
_RECENT_BARS = 20
_MOVE_RANGE = (1e-4, 0.1)
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NextSignalModel:
    """Logistic model of the log-odds of BUY, with an ``intercept`` and one weight per feature."""

    lengths: Lengths
    intercept: float
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, bars: DataFrame, lengths: Lengths = DEFAULT_LENGTHS) -> Self:
        """Fit the model on every bar that has a following bar in ``bars``.

        A single pass aggregates the examples into fine-grained headroom bins. The solver then
        iterates over at most about two thousand weighted rows, regardless of the number of bars.
        """
        binned_headroom = rint(col("headroom") / _HEADROOM_STEP) * _HEADROOM_STEP
        label = (col("actual") == BUY).cast("double").alias("label")
        examples = _with_headroom(bars, lengths).filter(col("actual").isNotNull())
        bin_counts = checkpoint(
            examples.groupBy(binned_headroom.alias("headroom"), "signal", label).count()
        )
        label_counts = dict(bin_counts.groupBy("label").sum("count").collect())
        if len(label_counts) < 2:
            return cls(
                lengths,
                math.log(
                    (label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)
                ),
            )
        training_df = bin_counts.withColumn(
            "features", array_to_vector(array(*_feature_columns()))
        )
        model = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-4).fit(
            training_df
        )
        return cls(lengths, model.intercept, tuple(map(float, model.coefficients)))

    def predict(self, bars: DataFrame) -> DataFrame:
        """Return each bar's ``signal``, the ``actual`` next one, and ``p_buy`` without look-ahead."""
        terms = [
            weight * feature
            for weight, feature in zip(self.weights, _feature_columns())
        ]
        p_buy = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return _with_headroom(bars, self.lengths).select(
            "symbol",
            col("date").alias("as_of"),
            "signal",
            "actual",
            p_buy.alias("p_buy"),
        )


def held_out_signal_forecast(bars: DataFrame, cutoff: date) -> DataFrame:
    """Fit on the bars before ``cutoff`` and predict for those on or after it."""
    model = NextSignalModel.fit(bars.filter(col("date") < cutoff))
    return model.predict(bars).filter(col("as_of") >= cutoff)


def _feature_columns() -> list[Column]:
    clipped_headrooms = [
        clamp(col("headroom"), -limit, limit) for limit in _HEADROOM_LIMITS
    ]
    return [*clipped_headrooms, (col("signal") == BUY).cast("double")]


def _with_headroom(bars: DataFrame, lengths: Lengths) -> DataFrame:
    retained_fast = Mean("staying_fast")
    retained_slow = Mean("staying_slow")
    window_lengths = {
        FAST_MEAN: lengths.fast,
        SLOW_MEAN: lengths.slow,
        retained_fast: lengths.fast - 1,
        retained_slow: lengths.slow - 1,
    }
    close = col("close")
    price = col("price")
    window = date_window()
    last_valid_close = last(
        when(is_averageable(close) & (close > 0), close), ignorenulls=True
    )
    abs_return = clamp(F.abs(price / lag(price).over(window) - 1), *_MOVE_RANGE)
    recent_window = window.rowsBetween(1 - _RECENT_BARS, Window.currentRow)
    df = (
        with_trailing_means(
            bars.withColumn("price", last_valid_close.over(cumulative_window(window))),
            window_lengths,
            window,
        )
        .withColumns(
            {"signal": to_signal(FAST_MEAN.exceeds(SLOW_MEAN)), "move": abs_return}
        )
        .withColumns(
            {
                "actual": lead("signal").over(window),
                "usual": avg("move").over(recent_window),
            }
        )
    )

    fast_weight = 1 / (retained_fast.count() + 1)
    slow_weight = 1 / (retained_slow.count() + 1)
    next_fast = (retained_fast.sum() + price) * fast_weight
    next_slow = (retained_slow.sum() + price) * slow_weight
    relative_gap = (next_fast - next_slow) / price - _TIE_TOLERANCE
    gap_per_move = greatest(
        F.abs(fast_weight - slow_weight) * col("usual"), lit(_TIE_TOLERANCE**2)
    )
    limit = _HEADROOM_LIMITS[-1]
    headroom = coalesce(clamp(relative_gap / gap_per_move, -limit, limit), lit(-limit))
    return df.withColumn("headroom", headroom)
