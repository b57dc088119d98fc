"""Test the output written by batch jobs, including after reruns and crash recovery."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberline.detector.model import MODELS_PER_PASS
from emberline.detector.scoring import score
from emberline.detector.store import ModelStore
from emberline.jobs import alerts, history
from emberline.jobs.detection import run_detection_job
from emberline.jobs.features import load_feature_matrix, run_csv_feature_job
from emberline.operators.readings import CONTENT_ID
from emberline.plans.inputs import matrix_rows, load_stored_readings
from emberline.plans.readings_sql import READING_HISTORY_MERGE
from emberline.plans.scoring_sql import DAILY_ALERT_RUNS
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import stage
from emberline.sources.tables import read_table, table_path
from tests.archives import HOT_SENSOR, write_threshold_model
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    stopped_at,
    collect_sorted_tuples,
)

PREDICTION_COLUMNS = ["reading_id", "anomaly_score", "severity"]


@pytest.fixture(scope="module")
def stored(spark, odd_archive):
    return load_stored_readings(spark, odd_archive)


@pytest.fixture(scope="module")
def matrix(spark, odd_archive):
    return stage(matrix_rows(spark, odd_archive))


@pytest.fixture(scope="module")
def model(spark, odd_archive):
    return ModelStore(spark, odd_archive).newest()


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def models(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "models"))


def test_csv_detection_reports_counts_and_does_not_duplicate_alerts(
    spark, odd_archive, models, output, caplog
):
    runs, features_path = [], f"{output}-features"
    with caplog.at_level(logging.INFO, "emberline"):
        for _ in range(2):
            run_csv_feature_job(
                spark, table_path(odd_archive, "csv_lines"), features_path
            )
            runs.append(run_detection_job(spark, features_path, models.folder, output))
    first, second = runs
    assert (first.n_new_alerts, second.n_new_alerts) == (first.n_anomalies, 0)
    assert first.n_loaded > first.n_usable == first.scored.count()
    assert first.anomaly_pct == pytest.approx(5, abs=0.5)
    assert (
        f"{first.n_anomalies} of {first.n_usable} usable rows are anomalous"
        in caplog.text
    )
    anomalies_df = first.scored.filter("is_ml_anomaly")
    alerts_df = alerts.alert_table(spark, output, CONTENT_ID).read()
    assert_same_rows(alerts_df, anomalies_df[alerts_df.columns])
    assert [alert.anomaly_score for alert in first.worst] == sorted(
        row.anomaly_score for row in anomalies_df.collect()
    )
    assert {path.name for path in Path(output).glob("s*")} == {
        f"severity={row.severity}" for row in first.worst
    }


def test_late_arriving_csv_row_does_not_duplicate_alerts(spark, tmp_path, output):
    csv_path = tmp_path / "export.csv"
    features_path = str(tmp_path / "features")
    models_path = write_threshold_model(tmp_path)
    lines = [
        "sensor_id,temperature,timestamp",
        ",20,2025-04-01",
        *[",390,2025-04-03"] * 2,
    ]
    for late_lines, n_new in [
        ([], 2),
        ([",25,2025-04-02"], 0),
        ([",390,2025-04-03 00:00:00"], 1),
    ]:
        lines += late_lines
        csv_path.write_text("\n".join(lines))
        run_csv_feature_job(spark, str(csv_path), features_path)
        matrix_df = load_feature_matrix(spark, features_path).rows
        assert alerts.generate_alerts(matrix_df, models_path, output) == n_new
    changes_df = alerts.rescore_alerts(
        matrix_df.filter("copy_no > 1"), ModelStore(spark, models_path).newest(), output
    )
    assert collect_sorted_tuples(changes_df, "copy_no", "outcome") == [
        (1, "cleared"),
        (2, "confirmed"),
        (3, "confirmed"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(output), "temperature", "copy_no"
    ) == [(390.0, 2), (390.0, 3)]


def test_writes_no_output_without_anomalies(stored, matrix, model, models, output):
    models.save([replace(model, score_offset=-1.0)])
    assert alerts.generate_alerts(matrix, models.folder, output) == 0
    alerts.run_daily_alerts(stored, models.folder, output)
    assert not Path(output).exists()


def test_partially_saved_model_is_not_active(model, models):
    with pytest.raises(LookupError):
        models.newest()
    models.save([model])
    with stopped_at(ParquetTable, "replace_partitions", call=2):
        models.save([replace(model, model_id=99)])
    assert models.newest().model_id == model.model_id


def test_store_finds_models_by_time_range_and_reloads_replaced_model(model, models):
    models.save([replace(model, model_id=i, trained_micros=10 * i) for i in range(4)])
    assert list(models.in_force(-9, -1)) == []
    assert [loaded.model_id for loaded in next(models.in_force(5, 20))] == [2, 1, 0]
    assert next(models.in_force(20, 29))[0] is next(models.in_force(25, 25))[0]
    models.save([replace(model, model_id=2, trained_micros=20, score_offset=-0.9)])
    assert [loaded.score_offset for loaded in next(models.in_force(20, 29))] == [-0.9]


def test_models_are_loaded_in_batches_without_duplicates(model, models):
    model_ids = list(reversed(range(MODELS_PER_PASS + 2)))
    models.save([replace(model, model_id=model_id) for model_id in model_ids])
    batches = [[loaded.model_id for loaded in batch] for batch in models.in_passes()]
    assert batches == [model_ids[:MODELS_PER_PASS], model_ids[MODELS_PER_PASS:]]


def test_daily_alerts_are_independent_of_date_range_batching(
    spark, odd_archive, stored, output
):
    day = at(days=1).date()
    for start_date, end_date in [
        (None, at().date()),
        (day, day),
        (day, day),
        (day, None),
    ]:
        alerts.run_daily_alerts(stored, odd_archive, output, start_date, end_date)
    expected = run_sql(DAILY_ALERT_RUNS, odd_archive)
    assert_same_rows(
        alerts.daily_alert_table(spark, output).read()[expected.column_names], expected
    )


def test_rescoring_replaces_stale_alerts(spark, matrix, model, output):
    alerts.store_alerts(
        alerts.with_scoring_metadata(score(matrix, replace(model, score_offset=-0.2))),
        output,
    )
    remaining_df = matrix.filter(F.col("sensor_id") == HOT_SENSOR)
    for outcomes in ({"cleared", "regraded", "confirmed"}, {"confirmed"}):
        assert {
            change.outcome
            for change in alerts.rescore_alerts(remaining_df, model, output).collect()
        } == outcomes
        expected_df = score(remaining_df, model).filter("is_ml_anomaly")
        assert_same_rows(
            alerts.alert_table(spark, output).read()[PREDICTION_COLUMNS],
            expected_df[PREDICTION_COLUMNS],
        )


def test_union_of_valid_and_quarantined_readings_equals_input(spark, stored, output):
    valid_df = history.validate_readings(stored, output)
    assert_same_rows(
        valid_df[stored.columns].union(spark.read.parquet(output)[stored.columns]),
        stored,
    )


def test_deduplication_is_idempotent(stored, output):
    first_pass_df = history.store_deduplicated(stored, output)
    second_pass_df = history.store_deduplicated(
        first_pass_df.drop("n_copies"), f"{output}-again"
    )
    assert_same_rows(second_pass_df, first_pass_df.withColumn("n_copies", F.lit(1)))


def test_interrupted_history_merge_is_resumed(spark, odd_archive, stored, output):
    messages_df = read_table(spark, odd_archive, "topic_messages")
    history.build_history(stored, output)
    with stopped_at(ParquetTable, "replace_partitions"):
        history.merge_topic_into_history(messages_df, output)
    history.merge_topic_into_history(messages_df, output)
    expected = run_sql(READING_HISTORY_MERGE, odd_archive).select(
        ["sensor_id", "event_time", "temperature"]
    )
    assert_same_rows(
        history.history_table(spark, output).read()[expected.column_names], expected
    )
