"""Change tracking for price bars: merge previews and revision history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from candlewick.frames import HOT_GROUP_ROWS, broadcast_if_small, keep_greatest
from candlewick.functions.dates import floor_div
from candlewick.schemas import BAR_KEY, BAR_PRECEDENCE, BAR_VALUES, PRICE_COLUMNS
from candlewick.scratch import checkpoint

_LOAD_KEY = (*BAR_KEY, "load_ts")
_REVISION_COLUMNS = (*BAR_KEY, "version", "prices.*", "valid_from", "valid_to")


def merge_change_counts(batch: DataFrame, prices: DataFrame) -> DataFrame:
    """Count, per symbol, the bars that merging a conformed batch would insert, update or leave as is.

    ``submitted`` counts raw rows, and ``stale`` counts updates that would overwrite a newer load.
    """
    incoming = keep_greatest(batch, BAR_KEY, BAR_PRECEDENCE, versions=count("*"))
    stored = keep_greatest(prices, BAR_KEY, BAR_PRECEDENCE).select(
        *BAR_KEY, struct(*BAR_VALUES).alias("stored"), col("load_ts").alias("stored_ts")
    )
    is_unchanged = struct(*BAR_VALUES) == col("stored")
    return (
        incoming.join(stored, list(BAR_KEY), "left")
        .groupBy("symbol")
        .agg(
            F.sum("versions").alias("submitted"),
            count_if(col("date").isNotNull() & col("stored").isNull()).alias(
                "inserted"
            ),
            count_if(~is_unchanged).alias("changed"),
            count_if(is_unchanged).alias("unchanged"),
            count_if(~is_unchanged & (col("load_ts") < col("stored_ts"))).alias(
                "stale"
            ),
        )
    )


def bar_revisions(loads: DataFrame, busy_above: int = HOT_GROUP_ROWS) -> DataFrame:
    """Return the SCD Type 2 history of each bar: versions numbered from 1, with validity intervals.

    A load starts a new version if its prices differ from the previous load. A bar can be reloaded
    any number of times, so to limit skew, bars with more than ``busy_above`` loads are split into
    one-minute slices. Versions are computed per slice and then merged across slice boundaries.
    """
    valid_loads = loads.dropna(subset=_LOAD_KEY)
    hot_keys = checkpoint(
        valid_loads.groupBy(*BAR_KEY).count().filter(col("count") > busy_above)
    )
    hot_key_lookup = broadcast_if_small(hot_keys)
    regular_loads = valid_loads.join(
        hot_key_lookup, list(BAR_KEY), "left_anti"
    ).repartition(*BAR_KEY)
    versions = _build_versions(_deduplicate_loads(regular_loads)).select(
        *_REVISION_COLUMNS
    )
    if hot_keys.isEmpty():
        return versions

    hot_loads = _deduplicate_loads(valid_loads).join(
        hot_key_lookup, list(BAR_KEY), "left_semi"
    )
    sliced_loads = hot_loads.withColumn("slice", floor_div(unix_seconds("load_ts"), 60))
    sliced_versions = _build_versions(
        sliced_loads.repartition(*BAR_KEY, "slice"), "slice"
    )
    return versions.union(
        _merge_sliced_versions(sliced_versions).select(*_REVISION_COLUMNS)
    )


def _deduplicate_loads(loads: DataFrame) -> DataFrame:
    deduplicated = keep_greatest(loads, _LOAD_KEY, PRICE_COLUMNS)
    return deduplicated.select(*_LOAD_KEY, struct(*PRICE_COLUMNS).alias("prices"))


def _build_versions(loads: DataFrame, *extra_partition_columns: str) -> DataFrame:
    window = Window.partitionBy(*BAR_KEY, *extra_partition_columns).orderBy("load_ts")
    is_unchanged = col("prices").eqNullSafe(lag("prices").over(window))
    version_starts = loads.withColumn("repeats", is_unchanged).filter(~col("repeats"))
    return version_starts.withColumns(
        {
            "version": row_number().over(window).cast("long"),
            "valid_from": col("load_ts"),
            "valid_to": lead("load_ts").over(window),
        }
    )


def _merge_sliced_versions(versions: DataFrame) -> DataFrame:
    """Merge per-slice versions per bar, dropping any that continue the previous slice's version."""
    slices = versions.groupBy(*BAR_KEY, "slice").agg(
        count("*").alias("versions"),
        min_by(struct("prices", "valid_from", "valid_to"), "version").alias("first"),
        max_by("prices", "version").alias("last_prices"),
    )
    bar_window = Window.partitionBy(*BAR_KEY)
    is_continuation = col("continues")
    slice_window = bar_window.orderBy("slice")
    later_slices_window = bar_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_versions = F.sum(col("versions") - is_continuation.cast("long")).over(
        slice_window
    )
    first_change_ts = when(is_continuation, col("first.valid_to")).otherwise(
        col("first.valid_from")
    )
    adjustments = slices.withColumn(
        "continues",
        col("first.prices").eqNullSafe(lag("last_prices").over(slice_window)),
    ).withColumns(
        {
            "shift": cumulative_versions - col("versions"),
            "next_start": F.min(first_change_ts).over(later_slices_window),
        }
    )
    return (
        versions.join(adjustments, [*BAR_KEY, "slice"])
        .filter(~is_continuation | (col("version") > 1))
        .withColumn("version", col("version") + col("shift"))
        .withColumn("valid_to", coalesce("valid_to", "next_start"))
    )
