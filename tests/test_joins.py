"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, spark_partition_id

from landfall.operators import counting
from landfall.operators.joins import skew_join, spread_join, semi_join, anti_join
from landfall.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    materialize_range_slices,
    with_preceding_values,
    with_running_aggregates,
)
from landfall.session import session_settings
from tests.support import (
    NO_COALESCE_CONF,
    SMALL_PARTITIONS_CONF,
    assert_rows_equal,
    get_executed_plan,
)


def generate_skewed_rows(seed, num_rows):
    rng = random.Random(seed)
    return [
        (rng.choice([0, 0, 0, 1, 1, None, rng.randrange(12)]), rng.randrange(num_rows))
        for _ in range(num_rows)
    ]


def get_max_partition_fraction(df, partition_column):
    sizes = [size for _, size in df.groupBy(partition_column).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_equi_join_with_different_key_types(frame, how):
    left_df = frame(generate_skewed_rows(1, 30), "key int, a int")
    right_df = frame(generate_skewed_rows(2, 9), "key bigint, b int")
    assert_rows_equal(
        skew_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how).collect(),
    )


def test_skewed_partition_is_split_when_joined_with_aggregate(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        assert "skew=true" in get_executed_plan(
            skew_join(df, df.groupBy("key").count(), ["key"])
        )


def test_semi_and_anti_joins_are_null_safe(frame):
    left_df = frame([(1, None), (1, 2), (None, None)], "a int, b int")
    right_df = frame([(1, None)] * 2, "a int, b int")
    assert_rows_equal(semi_join(left_df, right_df, ["a", "b"]), [(1, None)])
    assert_rows_equal(anti_join(left_df, right_df, ["a", "b"]), [(1, 2), (None, None)])


def test_spread_join_matches_inner_join_and_distributes_hot_keys(frame):
    left_df = frame(generate_skewed_rows(1, 200), "key int, a int")
    right_df = frame(generate_skewed_rows(2, 60), "key int, b int")
    expected_df = left_df.join(right_df, "key")
    actual_df = spread_join(left_df, right_df, ["key"], pairs_per_task=100)
    assert_rows_equal(actual_df, expected_df.collect())
    for key, max_fraction in ((0, 0.3), (1, 0.5)):
        hot_key_df = actual_df.withColumn("task", spark_partition_id()).filter(
            col("key") == key
        )
        assert get_max_partition_fraction(hot_key_df, "task") < max_fraction


@pytest.mark.parametrize("pairs_per_task", [10**6, 100])
def test_spread_join_uses_sort_merge_when_broadcast_is_disabled(frame, pairs_per_task):
    left_df = frame(generate_skewed_rows(1, 60), "key int, a int")
    right_df = frame(generate_skewed_rows(2, 30), "key int, b int")
    actual_df = spread_join(
        left_df, right_df, ["key"], pairs_per_task, may_broadcast=False
    )
    assert_rows_equal(actual_df, left_df.join(right_df, "key").collect())
    assert "SortMergeJoin [key" in get_executed_plan(actual_df)


@pytest.mark.parametrize("pairs_per_task", [10**6, 600, 50])
def test_reachable_target_counts_are_exact(frame, pairs_per_task):
    holders, targets = (
        [row for row in generate_skewed_rows(seed, 80) if row[0] is not None]
        for seed in (1, 2)
    )
    targets_by_holder = defaultdict(set)
    for join_key, holder in holders:
        targets_by_holder[holder].update(
            target for target_key, target in targets if target_key == join_key
        )
    counts_df = counting.count_reachable_targets(
        frame(holders, "via int, holder int"),
        frame(targets, "via int, target int"),
        pairs_per_task,
    )
    assert_rows_equal(
        counts_df,
        [
            (holder, len(reachable))
            for holder, reachable in targets_by_holder.items()
            if reachable
        ],
    )


def test_counts_targets_for_many_hot_keys_without_materializing_pairs(spark):
    df = spark.range(70 * 6000).selectExpr("id % 70 AS via", "id")
    counts_df = counting.count_reachable_targets(
        df.toDF("via", "holder"), df.toDF("via", "target")
    )
    assert_rows_equal(counts_df.groupBy("reached").count(), [(6000, 70 * 6000)])


@pytest.fixture
def sliced(spark, frame):
    rows = [
        (key or 0, position, value if value % 4 else None)
        for position, (key, value) in enumerate(generate_skewed_rows(3, 40))
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        return materialize_range_slices(
            frame(rows, "key int, place int, value int"), ["key"], ["place"]
        )


def test_running_aggregates_match_window_functions_across_slices(sliced):
    value = col("value")
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = sliced.select(
        "*",
        F.sum(value).over(preceding_window),
        F.max(value).over(preceding_window),
        F.min(value).over(following_window),
    )
    aggregates = {
        "total": RunningAggregate(F.sum, value),
        "high": RunningAggregate(F.max, value),
        "low": RunningAggregate(F.min, value, after=True),
    }
    assert_rows_equal(
        with_running_aggregates(sliced, ["key"], ["place"], **aggregates),
        expected_df.drop(SLICE_COLUMN).collect(),
    )
    assert get_max_partition_fraction(sliced.filter("key = 0"), SLICE_COLUMN) < 0.4


@pytest.mark.parametrize("count", [2, 7])
def test_preceding_values_are_found_across_slices(sliced, count):
    window = Window.partitionBy("key").orderBy("place").rowsBetween(-count, -1)
    expected_df = sliced.select(
        "key", "place", "value", collect_list("value").over(window)
    )
    assert_rows_equal(
        with_preceding_values(sliced, ["key"], ["place"], "value", count),
        expected_df.collect(),
    )
