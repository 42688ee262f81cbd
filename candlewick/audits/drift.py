"""Reconcile stored signals against signals recomputed from the full stored history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from candlewick.operators.own_lengths import (
    compute_crossover_per_setting,
    parse_model_lengths,
)
from candlewick.scratch import checkpoint

VERDICTS = ("unknown_model", "without_bar", "drifted", "agreed")


def signal_drift(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Count each symbol's signal rows by the first matching status in ``VERDICTS``.

    Both inputs have one row per symbol and date. Each signal is recomputed with the window lengths
    encoded in its model version, so drift reflects data changes rather than configuration changes.
    """
    model_keys = ["symbol", "model_version"]
    stored_df = checkpoint(
        signals.select(
            *model_keys,
            col("as_of").alias("date"),
            col("signal").alias("stored_signal")
        )
    )
    length_cols = parse_model_lengths(col("model_version"))
    settings_df = checkpoint(
        stored_df.select(*model_keys).distinct().withColumns(length_cols)
    ).dropna()
    match_status = (
        when(col("signal").isNull(), "without_bar")
        .when(col("signal") == col("stored_signal"), "agreed")
        .otherwise("drifted")
    )
    comparison_df = (
        stored_df.join(
            compute_crossover_per_setting(bars, settings_df),
            [*model_keys, "date"],
            "left",
        )
        .groupBy(*model_keys, match_status.alias("comparison"))
        .agg(count("*").alias("rows"))
    )
    status = when(col("fast_len").isNull(), "unknown_model").otherwise(
        col("comparison")
    )
    row_count = col("rows")
    status_counts = [
        F.sum(when(status == name, row_count).otherwise(0)).alias(name)
        for name in VERDICTS
    ]
    joined_df = comparison_df.join(settings_df, model_keys, "left")
    return joined_df.groupBy("symbol").agg(
        F.sum(row_count).alias("signal_rows"), *status_counts
    )
