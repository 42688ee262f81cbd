"""Skew-tolerant DataFrame helpers for deduplication, joins and partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from candlewick.scratch import checkpoint

BROADCAST_ROWS = 500_000

# Sorting this many bars or signals takes about 100 MB.
ROWS_PER_TASK = 500_000
# Below this fraction of ROWS_PER_TASK, a separate task or output file is not worth the overhead.
_MIN_TASK_FRACTION = 0.04

# A group with more rows than this (decades of daily bars) is treated as a hot key.
HOT_GROUP_ROWS = 10_000
MAX_LISTED_GROUPS = 200


def keep_greatest(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``precedence`` values.

    Null sorts lowest and NaN highest. With partial aggregation, each input partition shuffles at
    most one row per key. The result has the key, the precedence columns and any ``aggregates``.
    """
    max_struct = F.max(struct(*precedence)).alias("winner")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*key)
        .agg(max_struct, *extra_aggs)
        .select(*key, "winner.*", *aggregates)
    )


def deduplicate_hot_keys(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Apply :func:`keep_greatest` to the rows whose ``key[0]`` value is a hot key.

    The result is safe to shuffle by ``key[0]``. Deduplicating all rows would need an extra full
    shuffle, so the hot keys are first found with a count over that column. All rows are
    deduplicated only if there are too many hot keys to collect, or one of them is null.
    """
    rows = rows.select(*key, *precedence)
    hot_key_counts = rows.groupBy(key[0]).count().filter(col("count") > HOT_GROUP_ROWS)
    hot_keys = [value for value, _ in hot_key_counts.take(MAX_LISTED_GROUPS + 1)]
    if not hot_keys:
        return rows
    if len(hot_keys) > MAX_LISTED_GROUPS or None in hot_keys:
        return keep_greatest(rows, key, precedence)
    is_hot = col(key[0]).isin(hot_keys)
    non_skewed_df = rows.filter(~is_hot | col(key[0]).isNull())
    return non_skewed_df.union(keep_greatest(rows.filter(is_hot), key, precedence))


def deduplicate_partitioned(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate with :func:`keep_greatest`, partitioning by all key columns except the last.

    Downstream windows partitioned by those columns need no further shuffle.
    """
    partitioned_df = deduplicate_hot_keys(rows, key, precedence).repartition(*key[:-1])
    return keep_greatest(partitioned_df, key, precedence)


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the number of shuffle partitions for narrow DataFrames by counting their rows.

    The session's partition count is fixed, so its tasks grow with the input. This estimate targets
    a multiple of the cluster's cores, with at most ``ROWS_PER_TASK`` rows per partition on average.
    """
    min_tasks = sum(df.count() for df in dfs) / ROWS_PER_TASK
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        min(math.ceil(min_tasks / cores) * cores, int(min_tasks / _MIN_TASK_FRACTION)),
        1,
    )


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Full outer join two DataFrames that are unique on the join key and share no other columns.

    Shuffles once, on the first key column only, so windows partitioned by it need no extra shuffle.
    """
    union_df = left.unionByName(right, allowMissingColumns=True)
    value_aggs = [
        first(name, True).alias(name) for name in union_df.columns if name not in key
    ]
    partitioned_df = (
        union_df.repartition(num_partitions, key[0])
        if num_partitions
        else union_df.repartition(key[0])
    )
    return partitioned_df.groupBy(*key).agg(*value_aggs)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within ``BROADCAST_ROWS``."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table for joining to a DataFrame that may be skewed.

    A small lookup is broadcast. A large one is shuffled, and adaptive execution splits the hot key.
    """
    return broadcast_if_small(checkpoint(rows))


def skew_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner or left equi-join whose hot keys adaptive execution can split.

    Spark only splits a skewed join when both sides come directly from a shuffle, which is not the
    case after an aggregate on the join key. A null-safe join uses derived keys, which forces a new
    shuffle on both sides.
    """
    right_keys = {name: f"right_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    left: DataFrame, other: DataFrame, key: str, rows_per_salt: int = 200
) -> DataFrame:
    """Run a many-to-many inner join, salting the join key to distribute the output evenly.

    Adaptive execution detects skew by input size, so it misses keys with a small input and a large
    output. Each key's rows in ``left`` are hashed into salt buckets of about ``rows_per_salt``, and
    its rows in ``other`` are replicated once per bucket; a key with one bucket is not replicated.
    The result keeps the ``salt`` column so that downstream steps can reuse the partitioning.
    """
    salt_counts = left.groupBy(key).agg(ceil(count("*") / rows_per_salt).alias("salts"))
    row_salt = pmod(xxhash64(*left.columns), "salts")
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    salted_df = skew_join(left, salt_counts, [key]).withColumn("salt", row_salt)
    replicated_df = skew_join(other, salt_counts, [key]).withColumn("salt", all_salts)
    # Force a sort-merge join: a broadcast join would skip the shuffle and defeat the salting.
    return (
        salted_df.drop("salts")
        .hint("merge")
        .join(replicated_df.drop("salts"), [key, "salt"])
    )
