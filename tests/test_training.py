"""Validate training queries against brute-force references, invariants and holdout accuracy."""

import datetime
import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberline.detector.model import MODELS_PER_PASS, ForestSettings
from emberline.detector.per_group import score_per_sensor
from emberline.detector.sampling import get_tree_samples
from emberline.detector.scoring import score, score_by_model
from emberline.detector.store import DOCUMENT_NAME, ModelStore
from emberline.detector.training import fit
from emberline.jobs.detection import (
    retrain_daily,
    score_with_saved_model,
    train_detector,
)
from emberline.operators.features import FEATURES
from emberline.plans import training
from emberline.plans.inputs import matrix_rows
from emberline.session import TASK_ROWS_SETTING, spark_setting
from emberline.sources.scratch import stage
from emberline.sources.tables import read_table
from tests import brute_force
from tests.archives import HOT_SENSOR
from tests.support import assert_same_rows, at, collect_sorted_tuples, write_table

FEATURE_LIST = list(FEATURES)


@pytest.fixture(scope="module")
def matrix(spark, medium_archive) -> pd.DataFrame:
    return to_pandas_by_reading_id(matrix_rows(spark, medium_archive, "load_date"))


@pytest.fixture(scope="module")
def odd_matrix(spark, odd_archive):
    return stage(matrix_rows(spark, odd_archive, "load_date"))


def to_pandas_by_reading_id(df) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index("reading_id", verify_integrity=True)
        .sort_index()
    )


def get_hottest_reading_ids(pdf: pd.DataFrame) -> pd.Index:
    return pdf.temperature.nlargest(len(pdf) // 200).index


def assert_threshold_is_exact(anomaly_scores: pd.Series) -> None:
    assert anomaly_scores.quantile(0.05) == pytest.approx(0, abs=1e-12)


def test_anomaly_scores_correlate_with_reference_forest(spark, medium_archive, matrix):
    scored_pdf = to_pandas_by_reading_id(
        training.anomaly_detection_job(spark, medium_archive)
    )
    assert scored_pdf[FEATURE_LIST].equals(matrix[FEATURE_LIST])
    assert_threshold_is_exact(scored_pdf.anomaly_score)
    assert scored_pdf.is_ml_anomaly[get_hottest_reading_ids(matrix)].mean() >= 0.9
    sample_pdf = scored_pdf.sample(2000, random_state=0)
    reference_scores = brute_force.compute_raw_scores(
        brute_force.build_isolation_trees(matrix[FEATURE_LIST].to_numpy()),
        256,
        sample_pdf[FEATURE_LIST],
    )
    assert (
        np.corrcoef(
            sample_pdf.anomaly_score.rank(), pd.Series(reference_scores).rank()
        )[0, 1]
        > 0.9
    )


def test_fit_is_independent_of_row_order_and_partitioning(odd_matrix):
    shuffled_df = odd_matrix.repartition(16, "temperature").sortWithinPartitions(
        "temp_change"
    )
    baseline_fit, shuffled_fit = (
        fit(df, ["reading_id"], FEATURES)
        for df in (odd_matrix.coalesce(1), shuffled_df)
    )
    assert (
        baseline_fit.model.forest.node_size.tolist()
        == shuffled_fit.model.forest.node_size.tolist()
    )
    assert_same_rows(baseline_fit.scored, shuffled_fit.scored, tolerance=0)


def test_reloaded_model_matches_original_and_reference_scores(
    spark, odd_matrix, tmp_path
):
    fit_result = train_detector(odd_matrix, str(tmp_path))
    rescored_df = score_with_saved_model(odd_matrix, str(tmp_path))
    assert_same_rows(rescored_df, fit_result.scored.drop("dropped_round"), tolerance=0)
    scored_pdf = to_pandas_by_reading_id(fit_result.scored)
    model = ModelStore(spark, str(tmp_path)).newest()
    features_pdf = scored_pdf[FEATURE_LIST]
    standardised_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    reference_scores = brute_force.compute_raw_scores(
        brute_force.forest_to_node_lists(model.forest), 256, standardised_pdf
    )
    assert scored_pdf.raw_score.to_numpy() == pytest.approx(reference_scores)
    assert json.loads((tmp_path / DOCUMENT_NAME).read_text()) == {
        "model_type": "IsolationForest",
        "n_estimators": 100,
        "contamination": 0.05,
        "random_state": 42,
        "features": FEATURE_LIST,
        "scaler_mean": pytest.approx(features_pdf.mean().tolist()),
        "scaler_scale": pytest.approx(features_pdf.std(ddof=0).tolist()),
    }


def test_multi_pass_scoring_uses_assigned_model_for_each_row(
    spark, odd_archive, odd_matrix
):
    model = ModelStore(spark, odd_archive).newest()
    models = [
        replace(model, model_id=model_id, score_offset=-model_id / 40)
        for model_id in range(MODELS_PER_PASS + 2)
    ]
    assigned_df = odd_matrix.withColumn(
        "model_id", F.pmod("reading_id", len(models) + 1)
    )
    expected_score = F.when(
        F.col("model_id") < len(models), F.col("raw_score") + F.col("model_id") / 40
    )
    expected_df = score(assigned_df, model).select(
        "reading_id", expected_score.alias("anomaly_score")
    )
    assert_same_rows(
        score_by_model(assigned_df, models)[expected_df.columns], expected_df
    )


def test_samples_match_feature_matrix_distribution(spark, medium_archive, matrix):
    samples_pdf = training.forest_samples(spark, medium_archive).toPandas()
    ids_by_tree = samples_pdf.pivot(
        index="tree_no", columns="slot", values="reading_id"
    )
    assert (ids_by_tree.index.tolist(), ids_by_tree.columns.tolist()) == (
        list(range(100)),
        list(range(1, 257)),
    )
    assert (np.diff(ids_by_tree) > 0).all()
    for column in ("sensor_id", "load_date"):
        sample_freq, population_freq = (
            pdf[column].value_counts(normalize=True)
            for pdf in (matrix.loc[samples_pdf.reading_id], matrix)
        )
        assert sample_freq.sub(population_freq, fill_value=0).abs().max() < 0.02


def test_samples_depend_on_seed_but_not_partitioning(spark):
    def collect_samples(n_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_tuples(
            get_tree_samples(
                spark.range(0, 10**6, 1, n_partitions),
                "id",
                ForestSettings(5, random_state=seed),
            )
        )

    assert collect_samples(1, 42) == collect_samples(16, 42) != collect_samples(16, 43)


def test_stored_nodes_form_valid_trees(spark, odd_archive):
    nodes = {
        (node.tree_no, node.node_no): node
        for node in training.forest_nodes(spark, odd_archive).collect()
    }
    assert {
        (nodes[tree_no, 0].depth, nodes[tree_no, 0].node_size) for tree_no in range(100)
    } == {(0, 256)}
    split_nodes = [node for node in nodes.values() if node.feature is not None]
    assert len(nodes) == 100 + 2 * len(split_nodes)
    assert {node.feature for node in split_nodes} == set(FEATURES)
    for node in split_nodes:
        left = nodes[node.tree_no, node.left_no]
        right = nodes[node.tree_no, node.right_no]
        assert left.depth == right.depth == node.depth + 1 <= 8
        assert left.node_size + right.node_size == node.node_size
    assert {node[4:] for node in nodes.values() if node.feature is None} == {
        (None, None, None, None)
    }


def test_model_flags_high_temperatures_in_holdout_data(spark, medium_archive, matrix):
    scored_pdf = to_pandas_by_reading_id(
        training.model_reload_scoring(spark, medium_archive)
    )
    assert scored_pdf.in_training.equals(
        matrix.load_date < training.HOLD_OUT_FROM.date()
    )
    assert_threshold_is_exact(scored_pdf.anomaly_score[scored_pdf.in_training])
    assert (
        scored_pdf.is_ml_anomaly[
            get_hottest_reading_ids(matrix[~scored_pdf.in_training])
        ].mean()
        >= 0.9
    )


def test_each_refit_drops_five_percent_of_remaining_rows(spark, medium_archive, matrix):
    scored_pdf = to_pandas_by_reading_id(
        training.forest_refit_without_anomalies(spark, medium_archive)
    )
    assert scored_pdf.index.equals(matrix.index)
    dropped_fractions = (
        scored_pdf.dropped_round.value_counts() / len(scored_pdf)
    ).to_dict()
    assert dropped_fractions == pytest.approx({1: 0.05, 2: 0.05 * 0.95}, abs=0.001)
    is_dropped = scored_pdf.dropped_round.notna()
    assert is_dropped[get_hottest_reading_ids(matrix)].mean() >= 0.9
    assert (
        -1
        < scored_pdf.raw_score[is_dropped].mean()
        < scored_pdf.raw_score[~is_dropped].mean()
        < 0
    )


def test_sensors_with_enough_rows_are_scored_by_their_own_model(
    spark, medium_archive, matrix
):
    scored_pdf = to_pandas_by_reading_id(
        training.per_sensor_forests(spark, medium_archive)
    ).join(matrix.temperature)
    group_sizes = matrix.groupby("sensor_id", dropna=False).temperature.transform(
        "size"
    )
    assert scored_pdf.own_model.equals(group_sizes >= 256)
    groups = [
        pdf
        for _, pdf in scored_pdf.groupby(
            ["own_model", scored_pdf.sensor_id.where(scored_pdf.own_model)],
            dropna=False,
        )
    ]
    for pdf in groups:
        assert_threshold_is_exact(pdf.anomaly_score)
    assert (
        np.mean(
            [
                pdf.is_ml_anomaly[pdf.temperature == pdf.temperature.max()].any()
                for pdf in groups
            ]
        )
        >= 0.9
    )


def test_per_sensor_scores_are_independent_of_other_sensors_and_task_size(
    spark, odd_matrix
):
    is_hot_key = F.col("sensor_id") == HOT_SENSOR
    baseline_df = stage(score_per_sensor(odd_matrix))
    assert_same_rows(
        score_per_sensor(odd_matrix.where(is_hot_key)), baseline_df.where(is_hot_key)
    )
    with spark_setting(spark, TASK_ROWS_SETTING, 100):
        assert_same_rows(score_per_sensor(odd_matrix), baseline_df)


def test_daily_models_train_on_previous_seven_days(spark, medium_archive, matrix):
    scored_pdf = to_pandas_by_reading_id(
        training.rolling_daily_retraining(spark, medium_archive)
    )
    daily_counts = matrix.load_date.value_counts()
    window_counts = {
        day: sum(
            daily_counts.get(day - datetime.timedelta(age_days), 0)
            for age_days in range(1, 8)
        )
        for day in daily_counts.index
    }
    n_train = matrix.load_date.map(window_counts)
    assert scored_pdf.n_train.equals(n_train[n_train >= 256])
    assert (
        scored_pdf.anomaly_score[get_hottest_reading_ids(matrix.loc[scored_pdf.index])]
        < 0
    ).mean() >= 0.9


def test_daily_model_matches_standalone_fit(spark, odd_matrix, tmp_path):
    scored_df = retrain_daily(odd_matrix, str(tmp_path), training_days=2)
    assert collect_sorted_tuples(
        ModelStore(spark, str(tmp_path)).params.read(), "model_id"
    ) == collect_sorted_tuples(scored_df[["model_id"]].distinct())
    age_days = F.date_diff(F.lit(at(days=3).date()), "load_date")
    train_detector(odd_matrix.where(age_days.between(1, 2)), str(tmp_path / "own"))
    expected_df = score_with_saved_model(
        odd_matrix.where(age_days == 0), str(tmp_path / "own")
    )
    assert_same_rows(
        scored_df.where(age_days == 0).select(expected_df.columns), expected_df
    )


def test_climate_outliers_score_low(spark, medium_archive):
    key_columns = ["batch_id", "record_id"]
    scores = (
        training.climate_anomaly_scores(spark, medium_archive)
        .toPandas()
        .set_index(key_columns)
        .anomaly_score
    )
    records_pdf = (
        read_table(spark, medium_archive, "device_records")
        .toPandas()
        .drop_duplicates(key_columns)
    )
    measures_pdf = records_pdf.set_index(key_columns)[list(training.CLIMATE_MEASURES)]
    measures_pdf = measures_pdf[
        np.isfinite(measures_pdf).all(axis=1)
        & measures_pdf.temperature_celsius.between(0, 400, "neither")
    ]
    assert sorted(scores.index) == sorted(measures_pdf.index)
    assert_threshold_is_exact(scores)
    is_outlier = (
        (measures_pdf - measures_pdf.mean()).abs() > 5 * measures_pdf.std()
    ).any(axis=1)
    assert scores[measures_pdf.index[is_outlier]].mean() < scores.quantile(0.2)


@pytest.mark.parametrize("n_readings", [2, 40], ids=["one usable row", "constant rows"])
@pytest.mark.parametrize(
    "query", [training.anomaly_detection_job, training.per_sensor_forests]
)
def test_constant_readings_are_not_anomalous(spark, tmp_path, query, n_readings):
    write_table(
        tmp_path,
        "sensor_readings",
        [
            (reading_id, "a", 25.1, None, at().date())
            for reading_id in range(n_readings)
        ],
    )
    assert collect_sorted_tuples(
        query(spark, str(tmp_path)), "anomaly_score", "is_ml_anomaly"
    ) == [(0.0, False)] * (n_readings - 1)


def test_single_training_row_yields_null_scores(spark, tmp_path):
    write_table(
        tmp_path,
        "sensor_readings",
        [(day, "a", 20.0 + day, None, at(days=day).date()) for day in range(4)],
    )
    scored_df = training.model_reload_scoring(spark, str(tmp_path))
    assert collect_sorted_tuples(scored_df, "in_training", "anomaly_score") == [
        (False, None),
        (False, None),
        (True, None),
    ]
