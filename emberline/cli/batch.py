"""CLI commands for batch jobs."""

import datetime

from pyspark.sql import SparkSession

from emberline.detector.model import DEFAULT_SETTINGS, ForestSettings
from emberline.detector.store import ModelStore
from emberline.jobs import detection, failures, history, landing
from emberline.jobs.alerts import (
    backfill_alerts,
    generate_alerts,
    rescore_alerts,
    run_daily_alerts,
)
from emberline.jobs.features import (
    build_feature_table,
    load_feature_matrix,
    merge_day_into_features,
    run_csv_feature_job,
)
from emberline.jobs.forecast import run_forecast
from emberline.jobs.refresh import refresh_history
from emberline.jobs.retention import run_retention
from emberline.operators.features import filter_complete, with_features
from emberline.operators.listing import with_file_metadata, compute_folder_totals
from emberline.operators.readings import filter_valid, with_event_time
from emberline.sources.csv_files import read_feature_folder
from emberline.sources.file_store import list_files
from emberline.sources.tables import read_with_table_schema
from emberline.sources.topic import DEFAULT_TOPIC, publish_records

PREVIEW_ROWS = 20


def features(
    spark: SparkSession, csv: str, feature_folder: str, rows: int = PREVIEW_ROWS
) -> None:
    """Compute features from sensor CSV files and write them as CSV."""
    run_csv_feature_job(spark, csv, feature_folder)
    read_feature_folder(spark, feature_folder).show(rows, truncate=False)


def feature_table(
    spark: SparkSession,
    readings: str,
    output: str,
    load_date: datetime.date | None = None,
) -> None:
    """Build the Parquet feature table, or merge one day's load into it."""
    readings_df = read_with_table_schema(spark, readings, "sensor_readings")
    if load_date is None:
        build_feature_table(readings_df, output)
    else:
        merge_day_into_features(readings_df, load_date, output)


def detect(
    spark: SparkSession,
    feature_folder: str,
    model: str,
    alerts: str,
    trees: int = DEFAULT_SETTINGS.n_estimators,
    contamination: float = DEFAULT_SETTINGS.contamination,
    seed: int = DEFAULT_SETTINGS.random_state,
) -> None:
    """Train and save a detector, score the features and write the alerts."""
    detection.run_detection_job(
        spark, feature_folder, model, alerts, ForestSettings(trees, contamination, seed)
    )


def train(
    spark: SparkSession,
    feature_folder: str,
    model: str,
    trees: int = DEFAULT_SETTINGS.n_estimators,
    contamination: float = DEFAULT_SETTINGS.contamination,
    seed: int = DEFAULT_SETTINGS.random_state,
    fits: int = 1,
) -> None:
    """Train a detector and save it as the latest model."""
    features_df = load_feature_matrix(spark, feature_folder).rows
    detection.train_detector(
        features_df,
        model,
        settings=ForestSettings(trees, contamination, seed),
        n_fits=fits,
    )


def train_daily(spark: SparkSession, readings: str, model: str, output: str) -> None:
    """Save a model per load date, trained on the preceding week, and write that date's scored readings."""
    valid_df = with_event_time(
        filter_valid(read_with_table_schema(spark, readings, "sensor_readings"))
    ).drop("timestamp_text")
    scored_df = detection.retrain_daily(filter_complete(with_features(valid_df)), model)
    scored_df.write.mode("overwrite").parquet(output)


def score(spark: SparkSession, feature_folder: str, model: str, alerts: str) -> None:
    """Score features with the latest saved model and write the new alerts."""
    generate_alerts(load_feature_matrix(spark, feature_folder).rows, model, alerts)


def rescore(spark: SparkSession, feature_folder: str, model: str, alerts: str) -> None:
    """Sync an alert table to exactly match the latest model's alerts, and show the change counts."""
    changes_df = rescore_alerts(
        load_feature_matrix(spark, feature_folder).rows,
        ModelStore(spark, model).newest(),
        alerts,
    )
    changes_df.groupBy("outcome").count().orderBy("outcome").show()


def daily_alerts(
    spark: SparkSession,
    readings: str,
    model: str,
    alerts: str,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
) -> None:
    """Run anomaly detection for each load date in a range."""
    run_daily_alerts(
        read_with_table_schema(spark, readings, "sensor_readings"),
        model,
        alerts,
        first,
        last,
    )


def train_failures(
    spark: SparkSession,
    readings: str,
    faults: str,
    cutoff: datetime.datetime,
    model: str,
) -> None:
    """Train the failure classifier on data up to a cutoff, save it and evaluate it on later data."""
    readings_df = read_with_table_schema(spark, readings, "sensor_readings")
    faults_df = read_with_table_schema(spark, faults, "fault_reports")
    failures.run_failure_prediction(readings_df, faults_df, cutoff, model)


def rate_failures(spark: SparkSession, readings: str, model: str, output: str) -> None:
    """Write the predicted near-term failure risk for each reading."""
    failures.store_failure_risk(
        read_with_table_schema(spark, readings, "sensor_readings"), model, output
    )


def validate(spark: SparkSession, readings: str, output: str, rejects: str) -> None:
    """Validate readings and write valid and rejected rows to separate tables."""
    valid_df = history.validate_readings(
        read_with_table_schema(spark, readings, "sensor_readings"), rejects
    )
    valid_df.write.mode("overwrite").parquet(output)


def deduplicate(spark: SparkSession, readings: str, output: str) -> None:
    """Deduplicate retransmitted readings and write the result."""
    history.store_deduplicated(
        read_with_table_schema(spark, readings, "sensor_readings"), output
    )


def hourly(spark: SparkSession, readings: str, output: str) -> None:
    """Write hourly temperature statistics per sensor."""
    history.store_hourly_history(
        read_with_table_schema(spark, readings, "sensor_readings"), output
    )


def resample(spark: SparkSession, readings: str, output: str) -> None:
    """Resample each sensor's temperatures to one-minute intervals and write the result."""
    history.store_resampled(
        read_with_table_schema(spark, readings, "sensor_readings"), output
    )


def forecast(
    spark: SparkSession, readings: str, cutoff: datetime.datetime, output: str
) -> None:
    """Write each sensor's forecast for the day after a cutoff, and report the forecast error."""
    run_forecast(
        read_with_table_schema(spark, readings, "sensor_readings"), cutoff, output
    )


def retain(
    spark: SparkSession,
    readings: str,
    faults: str,
    output: str,
    run_date: datetime.date,
) -> None:
    """Roll up readings older than a week into hourly summaries and remove them from their load date partitions."""
    run_retention(
        readings,
        output,
        read_with_table_schema(spark, faults, "fault_reports"),
        run_date,
    )


def merge_history(
    spark: SparkSession, messages: str, output: str, readings: str | None = None
) -> None:
    """Upsert the topic's readings into the history table, first rebuilding it from the stored readings if given."""
    if readings is not None:
        history.build_history(
            read_with_table_schema(spark, readings, "sensor_readings"), output
        )
    history.merge_topic_into_history(
        read_with_table_schema(spark, messages, "topic_messages"), output
    )


def publish(
    spark: SparkSession, records: str, sink: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Publish one JSON message per device record to the topic."""
    publish_records(
        read_with_table_schema(spark, records, "device_records"), sink, topic
    )


def land(spark: SparkSession, uploads: str, records: str, store: str) -> None:
    """Write each uploaded batch to the file store as a JSON file."""
    landing.land_batches(
        read_with_table_schema(spark, uploads, "upload_batches"),
        read_with_table_schema(spark, records, "device_records"),
        store,
    )


def inventory(spark: SparkSession, store: str, rows: int = PREVIEW_ROWS) -> None:
    """Show the file store's total and per-folder sizes, and its most recently modified files."""
    files_df = list_files(spark, store)
    compute_folder_totals(files_df).orderBy("depth", "folder").show(
        rows, truncate=False
    )
    with_file_metadata(files_df).orderBy("modified_at", ascending=False).show(
        rows, truncate=False
    )


def summary(spark: SparkSession, store: str, output: str, rejects: str) -> None:
    """Write per-file totals and show the overall temperature count, mean, maximum and minimum."""
    landing.summarise_store(spark, store, output, rejects).show(
        truncate=False, vertical=True
    )


def compact(spark: SparkSession, store: str, output: str, rejects: str) -> None:
    """Compact the store's small files into one table partitioned by day."""
    landing.compact_store(spark, store, output, rejects)


def refresh(spark: SparkSession, store: str, output: str, rejects: str) -> None:
    """Incrementally refresh a table of the store's records, reading only new and changed files."""
    refresh_history(spark, store, output, rejects)


def backfill(
    spark: SparkSession, store: str, model: str, alerts: str, rejects: str
) -> None:
    """Backfill alerts for all records in the file store."""
    backfill_alerts(spark, store, model, alerts, rejects)


COMMANDS = (
    features,
    feature_table,
    detect,
    train,
    train_daily,
    score,
    rescore,
    daily_alerts,
    train_failures,
    rate_failures,
    validate,
    deduplicate,
    hourly,
    resample,
    forecast,
    retain,
    merge_history,
    publish,
    land,
    inventory,
    summary,
    compact,
    refresh,
    backfill,
)
