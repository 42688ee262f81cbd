"""Per-symbol exponential smoothing, computed with window sums instead of iteration."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, last, when, zeroifnull

from candlewick.operators.bars import date_window, cumulative_window

# Maximum weight for which a block's sum of weighted prices does not overflow a double.
_MAX_WEIGHT = 1e280


def with_exponential_smoothing(
    rows: DataFrame, step: Column, decay: float, **values: Column
) -> DataFrame:
    """Add a smoothed column per keyword argument: ``decay * previous + (1 - decay) * value``.

    All ``values`` must be null on the same rows, which leave the result unchanged. ``step`` is the
    zero-based running index of the non-null rows. Each series is seeded with its first value.

    The recurrence expands to a running sum of ``value / decay**step``, rescaled by ``decay**step``.
    To avoid overflow, the weights reset in blocks of thousands of bars. Each block carries over the
    decayed sum of the previous block; older blocks have a weight below 1e-279 and are ignored.
    """
    running_window = cumulative_window(date_window())
    if decay == 0:
        forward_filled = {
            name: last(value, True).over(running_window)
            for name, value in values.items()
        }
        return rows.withColumns(forward_filled)
    block_size = int(math.log(_MAX_WEIGHT, 1 / decay))
    scale = F.pow(decay, step % block_size)
    block_sums, carry_columns, totals = {}, {}, {}
    for name, value in values.items():
        weighted = when(step == 0, value).otherwise(value * (1 - decay)) / scale
        block_sums[name] = (
            F.sum(weighted).over(cumulative_window(date_window("block"))) * scale
        )
        is_block_start = value.isNotNull() & (step % block_size == 0)
        carry_columns[f"{name}_before"] = when(
            is_block_start, lag(name).over(date_window())
        )
        carry = zeroifnull(last(f"{name}_before", True).over(running_window))
        totals[name] = col(name) + carry * decay * scale
    with_blocks = rows.withColumn("block", floor(step / block_size))
    smoothed = (
        with_blocks.withColumns(block_sums)
        .withColumns(carry_columns)
        .withColumns(totals)
    )
    return smoothed.drop("block", *carry_columns)
