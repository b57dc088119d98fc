"""Test the physical plan properties that keep queries fast on large inputs."""

import re

import pytest

from emberline.jobs.alerts import alert_table, generate_alerts
from emberline.plans import features, ingestion, readings, scoring
from emberline.plans.inputs import matrix_rows
from tests.support import get_executed_plan


def test_features_use_single_scan_shuffle_and_sort_with_skewed_sensor(
    spark, odd_archive, tiny_tasks
):
    plan = get_executed_plan(features.sensor_features(spark, odd_archive))
    assert [
        plan.count(f"+- {node} ") for node in ("FileScan", "Exchange", "Sort", "Window")
    ] == [1, 1, 1, 1]


def test_validity_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, small_archive
):
    plan = get_executed_plan(readings.temperature_summary(spark, small_archive))
    assert "GreaterThan(temperature,0.0), LessThan(temperature,400.0)" in plan
    assert "ReadSchema: struct<temperature:double>" in plan


def test_top_anomalies_scores_once_and_avoids_full_sort(spark, small_archive):
    plan = get_executed_plan(scoring.top_anomalies(spark, small_archive))
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("TakeOrderedAndProject(limit=50"),
    ) == (1, 1)


def test_severity_filter_prunes_partitions(spark, small_archive, tmp_path):
    generate_alerts(matrix_rows(spark, small_archive), small_archive, str(tmp_path))
    plan = get_executed_plan(
        alert_table(spark, str(tmp_path)).read().where("severity = 'LOW'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*= LOW", plan)


@pytest.mark.parametrize(
    "query", [ingestion.normalized_readings, readings.reading_quality_report]
)
def test_parsing_uses_no_python_udfs(spark, small_archive, query):
    assert not re.search(
        "Python|InArrow|InPandas", get_executed_plan(query(spark, small_archive))
    )
