"""Tests for recurring jobs on stored tables: retention, refresh and forecasting."""

import json
import os

from pyspark.sql import functions as F
from emberline.jobs.retention import retained_table, run_retention, summary_table
from emberline.plans.inputs import load_valid_readings
from emberline.plans.training import HOLD_OUT_FROM, temperature_forecast
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.tables import SCHEMAS
from tests.support import (
    at,
    make_df,
    stopped_at,
    make_stored_readings_df,
    collect_sorted_tuples,
)


def test_daily_retention_counts_each_row_once_after_interrupted_run(spark, tmp_path):
    readings = [
        ("a", 10.0, 0, 0),
        ("a", 999.9, 1, 0),
        ("a", 30.0, 9, 1),
        ("a", 50.0, 10, 0),
        ("a", 70.0, 2, 2),
    ]
    faults_df = make_df(
        spark, [(1, "a", at(minutes=40), None, None, None)], SCHEMAS["fault_reports"]
    )
    readings_table = retained_table(spark, str(tmp_path / "kept"))
    hourly_table = summary_table(spark, str(tmp_path / "hours"))
    readings_table.replace(make_stored_readings_df(spark, readings))
    with stopped_at(ParquetTable, "merge"):
        run_retention(
            readings_table.path, hourly_table.path, faults_df, at(days=7).date()
        )
    run_retention(readings_table.path, hourly_table.path, faults_df, at(days=8).date())
    assert collect_sorted_tuples(readings_table.read(), "reading_id") == [(4,), (5,)]
    assert [row[:7] for row in collect_sorted_tuples(hourly_table.read())] == [
        ("a", at(), 3, 2, 20.0, 30.0, 10.0)
    ]


def test_forecast_error_is_at_most_half_of_median_baseline(spark, medium_archive):
    forecasts_pdf = (
        temperature_forecast(spark, medium_archive).toPandas().set_index("sensor_id")
    )
    is_before_holdout = (F.col("event_time") < HOLD_OUT_FROM) & (
        F.col("load_date") < HOLD_OUT_FROM.date()
    )
    train_temps_by_sensor = (
        load_valid_readings(spark, medium_archive)
        .where(is_before_holdout)
        .toPandas()
        .groupby("sensor_id")
        .temperature
    )
    assert (
        forecasts_pdf.groupby("sensor_id").n_train.sum().to_dict()
        == (24 * train_temps_by_sensor.size()).to_dict()
    )
    median_abs_error = (
        (forecasts_pdf.forecast_temp - forecasts_pdf.actual_temp).abs().median()
    )
    assert (
        median_abs_error
        <= 0.5
        * (train_temps_by_sensor.median() - forecasts_pdf.actual_temp).abs().median()
    )
