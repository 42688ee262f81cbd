"""Tests for the generic DataFrame utilities."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, when

from candlewick import frames
from candlewick.frames import keep_greatest, salted_join, full_outer_join, skew_join
from candlewick.schemas import DOUBLE, INT, STRING, build_schema
from tests.helpers import NAN, assert_same_rows, make_df, collect_sorted_rows


def table(spark, rows, **columns):
    return make_df(
        spark, [dict(zip(columns, row)) for row in rows], build_schema(**columns)
    )


def test_keep_greatest_orders_null_lowest_and_nan_highest(spark):
    rows = [
        ("a", None, 9),
        ("a", -1.0, 1),
        ("b", NAN, 1),
        ("b", float("inf"), 9),
        ("b", NAN, 2),
    ]
    versions_df = table(spark, rows, key=STRING, first=DOUBLE, second=INT)
    deduplicated_df = keep_greatest(
        versions_df, ["key"], ["first", "second"], versions=count("*")
    )
    assert_same_rows(deduplicated_df, [("a", -1.0, 1, 2), ("b", NAN, 2, 3)])


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 5, None: 5},
        {"a": 40, "b": 5, None: 5},
        dict.fromkeys("abc", 40),
        {None: 40, "a": 5},
    ],
    ids=["none hot", "one hot", "too many to list", "null is hot"],
)
def test_hot_key_handling_does_not_change_deduplication_result(
    spark, monkeypatch, sizes
):
    monkeypatch.setattr(frames, "HOT_GROUP_ROWS", 10)
    monkeypatch.setattr(frames, "MAX_LISTED_GROUPS", 2)
    rows = [(group, i % 3, i) for group, size in sizes.items() for i in range(size)]
    args = (
        table(spark, rows, group=STRING, day=INT, value=INT),
        ["group", "day"],
        ["value"],
    )

    assert (
        max(
            Counter(
                collect_sorted_rows(frames.deduplicate_hot_keys(*args), "group")
            ).values()
        )
        <= 10
    )
    assert_same_rows(frames.deduplicate_partitioned(*args), keep_greatest(*args))


def test_full_outer_join_matches_builtin_join(spark):
    left_df = table(spark, [("a", 1, 10), ("a", 2, None)], key=STRING, day=INT, x=INT)
    right_df = table(spark, [("a", 2, 20), ("b", 1, 30)], key=STRING, day=INT, y=INT)
    join_keys = ["key", "day"]
    assert_same_rows(
        full_outer_join(left_df, right_df, join_keys),
        left_df.join(right_df, join_keys, "full"),
    )


def test_skew_join_is_null_safe(spark):
    left_df = table(spark, [(None, 1), (0, 2), (5, 3)], key=INT, x=INT)
    right_df = table(spark, [(None, 10), (0, 20)], key=INT, y=INT)
    joined_df = skew_join(left_df, right_df, ["key"], "left")
    assert_same_rows(joined_df, [(None, 1, 10), (0, 2, 20), (5, 3, None)])


def test_salted_join_splits_only_hot_key_and_preserves_rows(spark):
    rows = [("hot", i) for i in range(300)] + [("cold", 1), ("cold", 1), ("alone", 2)]
    large_df = table(spark, rows, key=STRING, x=INT)
    small_df = table(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4)], key=STRING, y=INT
    )
    joined = salted_join(large_df, small_df, "key", rows_per_salt=30).toArrow()

    assert_same_rows(
        collect_sorted_rows(joined, "key", "x", "y"), large_df.join(small_df, "key")
    )
    salts_per_key = Counter(
        key for key, _ in set(collect_sorted_rows(joined, "key", "salt"))
    )
    assert salts_per_key == {"hot": 10, "cold": 1}


@pytest.fixture
def small_cluster(spark):
    """Return a session with auto-broadcast disabled and a 10 KB skewed-partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.mark.parametrize(
    "join",
    [
        lambda df, counts_df: skew_join(df, counts_df, ["key"]),
        lambda df, counts_df: df.join(frames.prepare_lookup(counts_df), "key"),
    ],
    ids=["skew_join", "large lookup"],
)
def test_aqe_splits_hot_key_when_joining_to_aggregate(
    small_cluster, monkeypatch, capsys, join
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 997)
    df = small_cluster.range(0, 50_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join(df, df.groupBy("key").count())

    assert len(joined_df.collect()) == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
