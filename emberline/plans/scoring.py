"""Queries that score the stored readings with the latest saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.detector.inspection import explain_alerts
from emberline.detector.scoring import score
from emberline.detector.store import ModelStore
from emberline.functions.grading import is_plausible
from emberline.functions.times import utc_date
from emberline.jobs import alerts as jobs
from emberline.operators.alerts import (
    alert_count_aggs,
    get_top_alerts,
    worst_score_aggs,
)
from emberline.operators.features import FEATURES, get_latest_features
from emberline.operators.runs import group_into_episodes
from emberline.operators.timeline import with_latest_record
from emberline.plans.inputs import (
    IDENTITY_COLUMNS,
    load_matrix_and_model,
    matrix_rows,
    load_scored_readings,
    load_stored_readings,
    load_valid_readings,
)
from emberline.sources.scratch import scratch_path, stage
from emberline.sources.tables import read_table, table_path


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and severity of every valid reading with complete features."""
    score_columns = [
        "raw_score",
        "anomaly_score",
        "ml_prediction",
        "is_ml_anomaly",
        "severity",
    ]
    return load_scored_readings(spark, data_dir).select(
        *IDENTITY_COLUMNS, "temperature", *score_columns
    )


def alerts_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomalies to a table partitioned by severity and read them back."""
    alerts_path = scratch_path(spark, "alerts")
    jobs.generate_alerts(matrix_rows(spark, data_dir), data_dir, alerts_path)
    return jobs.alert_table(spark, alerts_path).read()


def daily_alert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job once per load date, using only data loaded up to that date, and return the alert table."""
    alerts_path = scratch_path(spark, "alerts")
    jobs.run_daily_alerts(load_stored_readings(spark, data_dir), data_dir, alerts_path)
    alert_columns = [
        "sensor_id",
        "event_time",
        "temperature",
        "temp_change",
        "anomaly_score",
        "severity",
    ]
    return (
        jobs.daily_alert_table(spark, alerts_path)
        .read()
        .select("reading_id", "run_date", *alert_columns)
    )


def alerts_rescore_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert table with the previous model, merge in the latest model's scores, and return the changes."""
    new_model, *old_models = ModelStore(spark, data_dir).latest(2)
    matrix_df = stage(matrix_rows(spark, data_dir))
    alerts_path = scratch_path(spark, "alerts")
    for old_model in old_models:
        jobs.store_alerts(
            jobs.with_scoring_metadata(score(matrix_df, old_model)), alerts_path
        )
    changes_df = jobs.rescore_alerts(matrix_df, new_model, alerts_path)
    return changes_df.select(
        *IDENTITY_COLUMNS, "old_severity", "new_severity", "new_score", "outcome"
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most anomalous readings for operator triage."""
    top_alerts_df = get_top_alerts(_load_alerts(spark, data_dir))
    return top_alerts_df.select(
        "alert_rank", *IDENTITY_COLUMNS, "temperature", "anomaly_score", "severity"
    )


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run in one row: counts of loaded, valid, scored and anomalous readings, and alerts by severity."""
    input_counts_df = load_stored_readings(spark, data_dir).agg(
        F.count("*").alias("n_loaded"),
        F.count_if(is_plausible(F.col("temperature"))).alias("n_valid"),
    )
    alert_counts_df = load_scored_readings(spark, data_dir).agg(*alert_count_aggs())
    combined_df = input_counts_df.unionByName(alert_counts_df, allowMissingColumns=True)
    return combined_df.agg(*[F.max(name).alias(name) for name in combined_df.columns])


def anomaly_rate_by_sensor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly rate and worst severity per sensor and UTC day."""
    by_sensor_day = load_scored_readings(spark, data_dir).groupBy(
        "sensor_id", utc_date(F.col("event_time")).alias("event_date")
    )
    return by_sensor_day.agg(*alert_count_aggs(["HIGH"]), *worst_score_aggs())


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive alerts into episodes to avoid paging once per reading."""
    episodes_df = group_into_episodes(
        load_scored_readings(spark, data_dir, "prev_reading_id").filter("is_ml_anomaly")
    )
    return episodes_df.select(
        "first_reading_id", *episodes_df.drop("first_reading_id").columns
    )


def alerts_with_device_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its sensor's location, status, humidity and pressure as of the event time."""
    return with_latest_record(
        stage(_load_alerts(spark, data_dir).select(*IDENTITY_COLUMNS, "severity")),
        read_table(spark, data_dir, "device_records"),
        precedence=["measured_at", "batch_id", "record_id"],
        columns=[
            "measured_at",
            "location_name",
            "device_status",
            "humidity_percent",
            "pressure_hpa",
        ],
    )


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each alert by rescoring it with one feature at a time replaced by its training mean."""
    matrix_df, model = load_matrix_and_model(spark, data_dir)
    explanations_df = explain_alerts(
        score(matrix_df, model).filter("is_ml_anomaly"), model
    )
    return explanations_df.select(
        "reading_id",
        "feature",
        "feature_value",
        "z_value",
        "raw_score",
        "raw_score_without",
    )


def latest_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading with features and severity, ignoring readings dated after their load date."""
    latest_df = get_latest_features(
        load_valid_readings(spark, data_dir),
        eligible=utc_date(F.col("event_time")) <= F.col("load_date"),
    )
    scored_df = score(latest_df, ModelStore(spark, data_dir).newest())
    return scored_df.select(
        "sensor_id", "reading_id", "event_time", *FEATURES, "anomaly_score", "severity"
    )


def landed_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts from the landed JSON files, write them partitioned by severity, and read them back."""
    landing_path = table_path(data_dir, "landed_files")
    output_dir = scratch_path(spark, "backfill")
    return jobs.backfill_alerts(
        spark,
        landing_path,
        data_dir,
        f"{output_dir}/alerts",
        f"{output_dir}/unreadable",
    )


def _load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scored_readings(spark, data_dir).filter("is_ml_anomaly")
