"""Tests for the failure classifier: held-out accuracy, no future data leakage, and model persistence."""

import pytest
from pyspark.sql import functions as F

from emberline.jobs.failures import run_failure_prediction, store_failure_risk
from emberline.operators.readings import with_event_time
from emberline.plans.inputs import matrix_rows, load_stored_readings
from emberline.plans.training import HOLD_OUT_FROM, failure_prediction
from emberline.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, at, collect_sorted_tuples


@pytest.fixture(scope="module")
def inputs(spark, medium_archive):
    return load_stored_readings(spark, medium_archive), read_table(
        spark, medium_archive, "fault_reports"
    )


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("failures") / "model")


@pytest.fixture(scope="module")
def forecast(inputs, model_folder):
    return run_failure_prediction(*inputs, HOLD_OUT_FROM, model_folder)


def test_held_out_auc_matches_reference_and_meets_threshold(forecast):
    predictions = forecast.rows.toPandas()
    assert predictions.risk.between(0, 1).all()
    assert forecast.auc == pytest.approx(
        brute_force.area_under_roc(predictions.will_fail, predictions.risk)
    )
    assert forecast.auc >= 0.65


def test_no_leakage_from_future_readings_or_fault_reports(inputs, forecast, tmp_path):
    readings, faults = inputs
    is_past = F.coalesce(F.col("event_time") < at(days=3, hours=12), F.lit(True))
    past_inputs = with_event_time(readings).where(is_past), faults.where(
        F.col("started_at") < HOLD_OUT_FROM
    )
    past_predictions = run_failure_prediction(
        *past_inputs, HOLD_OUT_FROM, str(tmp_path / "model")
    ).rows
    assert_same_rows(
        past_predictions.drop("will_fail"),
        forecast.rows.where(is_past).drop("will_fail"),
    )


def test_saved_model_reproduces_risk_scores(inputs, forecast, model_folder, tmp_path):
    scored_df = store_failure_risk(inputs[0], model_folder, str(tmp_path / "risk"))
    assert_same_rows(
        scored_df.where(F.col("event_time") >= HOLD_OUT_FROM),
        forecast.rows.drop("will_fail"),
        tolerance=0,
    )


def test_scores_all_valid_edge_case_readings_in_holdout_period(
    spark, odd_archive, tiny_tasks
):
    scored_df = failure_prediction(spark, odd_archive).where(
        F.col("risk").between(0, 1)
    )
    expected_df = (
        matrix_rows(spark, odd_archive)
        .dropna()
        .where(F.col("event_time") >= HOLD_OUT_FROM)
    )
    assert collect_sorted_tuples(scored_df, "reading_id") == collect_sorted_tuples(
        expected_df, "reading_id"
    )


def test_risk_is_zero_without_fault_reports(spark, odd_archive, tmp_path):
    no_faults = read_table(spark, odd_archive, "fault_reports").limit(0)
    forecast = run_failure_prediction(
        load_stored_readings(spark, odd_archive),
        no_faults,
        HOLD_OUT_FROM,
        str(tmp_path),
    )
    assert (
        collect_sorted_tuples(forecast.rows[["risk"]].distinct()),
        forecast.auc,
    ) == ([(0.0,)], None)
