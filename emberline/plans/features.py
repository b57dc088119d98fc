"""Queries that compute, store and scale the per-sensor features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.detector.scaler import Scaler, measure_drift
from emberline.detector.store import ModelStore
from emberline.jobs import features as jobs
from emberline.operators.elapsed import with_time_based_features
from emberline.operators.features import DERIVED_COLUMNS, FEATURES
from emberline.plans.inputs import (
    IDENTITY_COLUMNS,
    export_features,
    load_features,
    matrix_rows,
    load_stored_readings,
    load_valid_readings,
)
from emberline.sources.csv_files import read_feature_folder
from emberline.sources.scratch import scratch_path, stage
from emberline.sources.tables import table_path


def sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading with its previous temperature, change, and rolling mean, minimum and maximum."""
    return load_features(spark, data_dir).select(
        *IDENTITY_COLUMNS, "temperature", *DERIVED_COLUMNS
    )


def csv_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from the exported CSV files, write them to a CSV directory and read them back."""
    output_dir = scratch_path(spark, "features")
    jobs.run_csv_feature_job(spark, table_path(data_dir, "csv_lines"), output_dir)
    return read_feature_folder(spark, output_dir).select(
        "sensor_id", "event_time", "temperature", *DERIVED_COLUMNS
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and columns of the exported features that the detector can use."""
    return jobs.load_feature_matrix(spark, export_features(spark, data_dir)).rows


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest load into a feature table built from earlier loads, and return each row with its outcome."""
    readings = load_stored_readings(spark, data_dir)
    path = scratch_path(spark, "features")
    load_date = F.col("load_date")
    (latest_load_date,) = readings.agg(F.max(load_date)).first()
    jobs.build_feature_table(readings.filter(load_date < latest_load_date), path)
    jobs.merge_day_into_features(readings, latest_load_date, path)
    is_inserted = load_date == latest_load_date
    is_updated = F.col("merged_on") == latest_load_date
    outcome = (
        F.when(is_inserted, "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
        .alias("outcome")
    )
    return (
        jobs.feature_table(spark, path)
        .read()
        .select(*IDENTITY_COLUMNS, "temperature", *DERIVED_COLUMNS, outcome)
    )


def time_based_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute change per minute and rolling 15-minute statistics, which are comparable across reporting rates."""
    valid_readings = load_valid_readings(spark, data_dir).drop("load_date")
    return with_time_based_features(
        valid_readings, n_rows=load_stored_readings(spark, data_dir).count()
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the five features over the whole feature matrix."""
    matrix = stage(matrix_rows(spark, data_dir))
    standardised = Scaler.fit(matrix, FEATURES).standardised()
    return matrix.select(
        *IDENTITY_COLUMNS,
        *[value.alias(f"z_{name}") for name, value in standardised.items()],
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean and standard deviation per load date, scaled with the latest model's scaler.

    Without drift, these are 0 and 1.
    """
    scaler = ModelStore(spark, data_dir).newest_scaler()
    return measure_drift(
        matrix_rows(spark, data_dir, "load_date"), scaler, by="load_date"
    )
