"""Test that building or merging a large table avoids shuffling its output rows."""

import pytest
from pyspark.sql import functions as F

from emberline.jobs.features import build_feature_table, feature_table
from emberline.operators import series
from emberline.operators.features import with_features
from emberline.operators.readings import with_event_time
from emberline.session import TASK_ROWS_SETTING, spark_setting
from emberline.sources.parquet_table import ParquetTable
from tests.support import (
    assert_same_rows,
    make_df,
    stopped_at,
    make_stored_readings_df,
    collect_sorted_tuples,
    written_plans,
)

SCHEMA = "id bigint, value double, day int"
INITIAL_ROWS = [(None, 0.0, None)] + [(i, 0.0, i % 3) for i in range(900)]
UPSERT_ROWS = [(None, 1.0, None), (4, 1.0, 1)] + [
    (i, 1.0, 2) for i in range(1000, 1300)
]
MERGED_ROWS = (
    UPSERT_ROWS[:1]
    + INITIAL_ROWS[1:5]
    + UPSERT_ROWS[1:2]
    + INITIAL_ROWS[6:]
    + UPSERT_ROWS[2:]
)


@pytest.fixture
def table(spark, tmp_path, tiny_tasks):
    table = ParquetTable(
        spark, str(tmp_path / "table"), SCHEMA, key=("id",), partition_by=("day",)
    )
    table.replace(make_df(spark, INITIAL_ROWS, SCHEMA))
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield table


def test_insert_heavy_merge_does_not_shuffle_unchanged_rows(spark, table):
    with written_plans() as plans:
        table.merge(make_df(spark, UPSERT_ROWS, SCHEMA))
    *_, staging_plan, commit_plan = plans
    assert "BroadcastHashJoin" in staging_plan and "SortMergeJoin" not in staging_plan
    assert "Exchange" not in commit_plan
    assert collect_sorted_tuples(table.read()) == MERGED_ROWS


def test_shuffle_free_merge_is_recoverable_and_idempotent(spark, table):
    with stopped_at(ParquetTable, "replace_partitions"):
        table.merge(make_df(spark, UPSERT_ROWS, SCHEMA))
    table.complete_stopped_merges()
    assert collect_sorted_tuples(table.read()) == MERGED_ROWS
    with written_plans() as plans:
        table.merge(make_df(spark, UPSERT_ROWS, SCHEMA))
    assert not any("Broadcast" in plan for plan in plans)
    assert collect_sorted_tuples(table.read()) == MERGED_ROWS


def test_shuffle_free_merge_moves_last_row_out_of_partition(spark, table):
    table.merge(
        make_df(spark, [(None, 1.0, 0)], SCHEMA),
        deletes=make_df(spark, INITIAL_ROWS[:1], SCHEMA),
    )
    assert collect_sorted_tuples(table.read()) == [(None, 1.0, 0), *INITIAL_ROWS[1:]]


@pytest.mark.parametrize(
    "n_days, regrouped", [(2, False), (30, True)], ids=["crowded days", "quiet days"]
)
def test_features_are_rebalanced_by_day_only_to_avoid_small_files(
    spark, tmp_path, n_days, regrouped
):
    stored_df = make_stored_readings_df(
        spark,
        [(f"s{n % 7}", 20.0 + n % 11, 1440 * (n % n_days) + n, 40) for n in range(600)],
    )
    table = feature_table(spark, str(tmp_path / "features"))
    with spark_setting(spark, TASK_ROWS_SETTING, 200), written_plans() as plans:
        build_feature_table(stored_df, table.path)
    assert ("REBALANCE" in plans[0]) == regrouped
    expected_df = with_features(with_event_time(stored_df)).drop("timestamp_text")
    assert_same_rows(table.read()[expected_df.columns], expected_df)


def test_sort_adds_partitions_beyond_session_default_to_respect_row_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(series, "MAX_SORTED_ROWS", 100)
    df = spark.range(2400).withColumn("key", F.col("id") % 800)
    with spark_setting(spark, TASK_ROWS_SETTING, 10):
        lagged_df = series.Series(df, ["key"], ["id"]).look_back(
            1, {"previous": F.lag("id")}
        )
    rows = lagged_df.select(
        "id", "previous", F.spark_partition_id().alias("task")
    ).collect()
    assert {row.id: row.previous for row in rows} == {
        n: n - 800 if n >= 800 else None for n in range(2400)
    }
    assert len({row.task for row in rows}) == 24
