"""Test that sliced windows match standard windows while splitting skewed keys across tasks."""

import random

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

from emberline.operators.joins import GROUP_SIZE, join_group_values, join_null_safe
from emberline.operators.series import Fold, Series, get_last_rows
from emberline.session import TASK_ROWS_SETTING, spark_setting
from tests.support import assert_same_rows, at, make_df, get_executed_plan

KEY, ORDER = ["key"], ["time", "id"]


def make_ordered_window() -> WindowSpec:
    return Window.partitionBy(KEY).orderBy(ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with skewed keys, including null, and many null or tied timestamps."""
    rng = random.Random(5)

    def make_row(row_id: int) -> tuple:
        key = rng.choice(
            ["busy", "busy", None, 'odd "key"', f"quiet-{rng.randrange(60)}"]
        )
        timestamp = rng.choice([None, at(), at(microseconds=rng.randrange(1000))])
        return (
            row_id,
            key,
            timestamp,
            rng.choice([None, rng.randrange(100), rng.randrange(100)]),
        )

    return make_df(
        spark,
        map(make_row, range(2000)),
        "id bigint, key string, time timestamp, value bigint",
    )


@pytest.mark.parametrize("depth", [1, 2, 30])
def test_look_back_matches_standard_window(rows, tiny_tasks, depth):
    lags = {f"back_{offset}": F.lag("value", offset) for offset in {1, depth}}
    expected_df = rows.withColumns(
        {name: lag.over(make_ordered_window()) for name, lag in lags.items()}
    )
    assert_same_rows(Series(rows, KEY, ORDER).look_back(depth, lags), expected_df)


def test_running_aggregates_match_standard_window(rows, tiny_tasks):
    frames = {
        False: (Window.unboundedPreceding, 0),
        True: (0, Window.unboundedFollowing),
    }
    running_aggs = {
        f"{agg_func.__name__}_{backward}": Fold(agg_func, F.col("value"), backward)
        for agg_func in (F.sum, F.max, F.min)
        for backward in frames
    }
    expected_cols = {
        name: agg.aggregate(agg.value).over(
            make_ordered_window().rowsBetween(*frames[agg.backward])
        )
        for name, agg in running_aggs.items()
    }
    assert_same_rows(
        Series(rows, KEY, ORDER).running(running_aggs), rows.withColumns(expected_cols)
    )


def test_skewed_key_with_identical_timestamps_is_split_across_tasks(spark):
    skewed_df = spark.range(200_000).withColumns(
        {"key": F.lit("busy"), "time": F.lit(at())}
    )
    with spark_setting(spark, TASK_ROWS_SETTING, 1000), spark_setting(
        spark, "spark.sql.adaptive.enabled", False
    ):
        lagged_df = Series(skewed_df, KEY, ORDER).look_back(
            1, {"previous": F.lag("id")}
        )
        partition_counts_df = (
            lagged_df.filter("previous = id - 1")
            .groupBy(F.spark_partition_id())
            .count()
        )
        n_correct, max_partition_rows = partition_counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert n_correct == 199_999
    assert max_partition_rows < 200_000 / 3


def test_last_rows_are_limited_before_the_shuffle(rows):
    latest_df = get_last_rows(rows, KEY, ORDER, 2)
    expected_df = (
        rows.withColumn("next", F.lead("id", 2).over(make_ordered_window()))
        .filter("next IS NULL")
        .drop("next")
    )
    assert "row_number(), 2, Partial" in get_executed_plan(latest_df)
    assert_same_rows(latest_df, expected_df)


@pytest.mark.parametrize(
    "max_broadcast", [1000, 4], ids=["few groups", "too many to broadcast"]
)
def test_join_group_values_matches_null_safe_join(rows, max_broadcast):
    groups_df = rows.groupBy(KEY).agg(
        F.count("*").alias(GROUP_SIZE), F.max("value").alias("peak")
    )
    assert_same_rows(
        join_group_values(rows, groups_df, KEY, max_broadcast),
        join_null_safe(rows, groups_df, KEY),
    )
