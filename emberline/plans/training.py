"""Model training queries. Results are randomized but reproducible, regardless of row order and partitioning."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.detector.model import DEFAULT_SETTINGS
from emberline.detector.per_group import score_per_sensor
from emberline.detector.sampling import get_tree_samples
from emberline.detector.scaler import Scaler
from emberline.detector.scoring import score
from emberline.detector.store import ModelStore
from emberline.detector.training import fit
from emberline.functions.grading import is_anomaly
from emberline.jobs import detection
from emberline.jobs.failures import run_failure_prediction
from emberline.jobs.forecast import run_forecast
from emberline.operators.climate import CLIMATE_MEASURES, filter_complete_measurements
from emberline.operators.features import FEATURES
from emberline.plans.inputs import (
    IDENTITY_COLUMNS,
    export_features,
    matrix_rows,
    load_stored_readings,
)
from emberline.sources.scratch import scratch_path, stage
from emberline.sources.tables import read_table

# Train/test cutoff: models are trained on earlier data and evaluated on the rest.
HOLD_OUT_FROM = datetime.datetime(2025, 4, 3, tzinfo=datetime.UTC)

REFIT_COUNT = 3


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full detection job on stored features and return every usable reading with its prediction."""
    root = scratch_path(spark, "detection")
    result = detection.run_detection_job(
        spark, export_features(spark, data_dir), f"{root}/model", f"{root}/alerts"
    )
    output_cols = [
        "ml_prediction",
        "anomaly_score",
        "is_ml_anomaly",
        "severity",
        "detection_method",
        "alert_timestamp",
    ]
    return result.scored.select(*IDENTITY_COLUMNS, *FEATURES, *output_cols)


def model_info_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler, save it with the detector's settings as JSON, and read it back, one row per feature."""
    store = ModelStore(spark, scratch_path(spark, "model"))
    metadata = DEFAULT_SETTINGS.described()
    store.write_document(metadata, Scaler.fit(matrix_rows(spark, data_dir), FEATURES))
    features = store.read_document().select(
        "*", F.posexplode("features").alias("feature_pos", "feature")
    )
    scaler_cols = [
        F.get(name, "feature_pos").alias(name)
        for name in ("scaler_mean", "scaler_scale")
    ]
    return features.select("feature_pos", "feature", *scaler_cols, *metadata)


def forest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings sampled to train each tree in the forest."""
    return get_tree_samples(
        stage(matrix_rows(spark, data_dir).select("reading_id")), "reading_id"
    )


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the full feature matrix and store it as one row per node."""
    matrix = stage(matrix_rows(spark, data_dir).select("reading_id", *FEATURES))
    return detection.store_forest_nodes(matrix, scratch_path(spark, "nodes"))


def model_reload_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Train on data loaded before ``cutoff``, then reload the saved model and score all readings."""
    features = matrix_rows(spark, data_dir, "load_date")
    matrix = stage(
        features.withColumn("in_training", F.col("load_date") < cutoff.date()).drop(
            "load_date"
        )
    )
    train_df = matrix.filter("in_training").select("reading_id", *FEATURES)
    model_dir = scratch_path(spark, "model")
    if train_df.count() < 2:
        scored = score(matrix, None)
    else:
        detection.train_detector(train_df, model_dir)
        scored = detection.score_with_saved_model(matrix, model_dir)
    return scored.select(
        *IDENTITY_COLUMNS, "in_training", "anomaly_score", "is_ml_anomaly"
    )


def forest_refit_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three times, removing anomalies between fits so that frequent faults are not learned as normal."""
    matrix = stage(matrix_rows(spark, data_dir))
    result = detection.train_detector(
        matrix, scratch_path(spark, "model"), n_fits=REFIT_COUNT
    )
    return result.scored.select(*IDENTITY_COLUMNS, "dropped_round", "raw_score")


def per_sensor_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor with its own detector, since normal temperature ranges differ between sensors."""
    scored = score_per_sensor(stage(matrix_rows(spark, data_dir))).select(
        *IDENTITY_COLUMNS, "own_model", "anomaly_score"
    )
    return scored.withColumn("is_ml_anomaly", is_anomaly(F.col("anomaly_score")))


def rolling_daily_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily load with a detector trained on the preceding week to adapt to gradual drift."""
    matrix = matrix_rows(spark, data_dir, "load_date").drop("event_time")
    scored = detection.retrain_daily(matrix, scratch_path(spark, "models"))
    return scored.select(
        "reading_id", "sensor_id", "load_date", "n_train", "anomaly_score", "severity"
    )


def climate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deduplicated device records for multivariate anomalies in temperature, humidity and pressure."""
    key_cols = ["batch_id", "record_id"]
    context_cols = ["sensor_id", "measured_at"]
    complete_records = filter_complete_measurements(
        read_table(spark, data_dir, "device_records")
    )
    records = stage(
        complete_records.select(*key_cols, *context_cols, *CLIMATE_MEASURES).distinct()
    )
    return fit(records, key_cols, CLIMATE_MEASURES).scored.select(
        *key_cols, *context_cols, "anomaly_score", "severity"
    )


def failure_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return the predicted 30-minute fault risk and the actual label for each reading from ``cutoff`` onward."""
    faults = read_table(spark, data_dir, "fault_reports")
    result = run_failure_prediction(
        load_stored_readings(spark, data_dir),
        faults,
        cutoff,
        scratch_path(spark, "model"),
    )
    return result.rows.select(*IDENTITY_COLUMNS, "will_fail", "risk")


def temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return each sensor's forecast for the 24 hours from ``cutoff``, along with the observed median."""
    return run_forecast(
        load_stored_readings(spark, data_dir), cutoff, scratch_path(spark, "forecasts")
    )
