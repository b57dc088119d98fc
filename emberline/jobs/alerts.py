"""Jobs that score readings with a saved detector and maintain alert tables, all partitioned by severity."""

import datetime
import logging
import time
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.detector.model import MODEL_TYPE, Model
from emberline.detector.scoring import score
from emberline.detector.store import ModelStore
from emberline.functions.grading import NO_ALERT
from emberline.jobs.landing import load_records
from emberline.jobs.sensor_days import get_readings_with_lookback, sensor_day_index
from emberline.operators.features import (
    FEATURES_SCHEMA,
    compute_point_in_time_features,
    filter_complete,
    with_features,
)
from emberline.operators.readings import (
    READING_ID,
    get_key_columns,
    filter_valid,
    with_event_date,
    with_event_time,
)
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import scratch_path, scratch_scope, stage

log = logging.getLogger(__name__)

_ALERT_COLUMNS = (
    f"sensor_id string, event_time timestamp, {FEATURES_SCHEMA}, ml_prediction int, anomaly_score double, "
    "is_ml_anomaly boolean, severity string, detection_method string, alert_timestamp timestamp"
)

# Load dates per catch-up batch. Alerts are written after each batch so an interruption does not lose all progress.
_DAYS_PER_PASS = 31


def alert_table(
    spark: SparkSession, path: str, key_columns: tuple[str, ...] = READING_ID
) -> ParquetTable:
    """Return the alert table for stored readings, keyed by ``key_columns``. The last key column must be an integer."""
    schema = f"{key_columns[-1]} bigint, {_ALERT_COLUMNS}"
    return ParquetTable(
        spark, path, schema, key=key_columns, partition_by=("severity",)
    )


def daily_alert_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the daily alert table, which records the ``run_date`` that raised each alert."""
    schema = f"reading_id bigint, {_ALERT_COLUMNS}, run_date date"
    return ParquetTable(
        spark, path, schema, key=("reading_id",), partition_by=("severity", "run_date")
    )


def with_scoring_metadata(scored: DataFrame) -> DataFrame:
    """Add the detection method and alert timestamp. The timestamp is a literal, so it is stable across actions."""
    now = F.timestamp_micros(F.lit(time.time_ns() // 1000))
    return scored.withColumns(
        {"detection_method": F.lit(MODEL_TYPE), "alert_timestamp": now}
    )


def store_alerts(scored: DataFrame, path: str) -> int:
    """Append anomalous rows that are not already in the alert table and return their count."""
    n_new = alert_table(scored.sparkSession, path, get_key_columns(scored)).append_new(
        scored.filter("is_ml_anomaly")
    )
    log.info("%d new alerts in %s", n_new, path)
    return n_new


def generate_alerts(features: DataFrame, model_folder: str, path: str) -> int:
    """Score a feature matrix with the latest saved model and append the new alerts."""
    return store_alerts(
        with_scoring_metadata(
            score(features, ModelStore(features.sparkSession, model_folder).newest())
        ),
        path,
    )


def run_daily_alerts(
    readings: DataFrame,
    model_folder: str,
    path: str,
    first_date: datetime.date | None = None,
    last_date: datetime.date | None = None,
) -> None:
    """Generate alerts for each load date in the inclusive range. An omitted bound leaves that end unbounded.

    Each run uses only data loaded by its run date, so reruns produce the same alerts. During catch-up,
    several days share one sort. Historical reads are limited to the load dates listed in the sensor-day index,
    which is stored under the alert table only once that table exists, since a run without alerts writes nothing.
    """
    spark = readings.sparkSession
    load_date = F.col("load_date")
    model = ModelStore(spark, model_folder).newest()
    table = daily_alert_table(spark, path)
    in_range = readings.filter(
        load_date.between(first_date or load_date, last_date or load_date)
    )
    run_dates = sorted(
        day for (day,) in in_range.select(load_date).distinct().collect()
    )
    valid = with_event_date(with_event_time(filter_valid(readings))).drop(
        "timestamp_text"
    )
    for batch_dates in batched(run_dates, _DAYS_PER_PASS):
        with scratch_scope():
            index = sensor_day_index(
                spark, path if table.exists() else scratch_path(spark, "alerts")
            )
            has_history = first_date is not None or batch_dates[0] > run_dates[0]
            batch_input = (
                stage(get_readings_with_lookback(valid, index, batch_dates))
                if has_history
                else valid
            )
            features = filter_complete(
                compute_point_in_time_features(batch_input, batch_dates)
            )
            alerts = (
                with_scoring_metadata(score(features, model))
                .filter("is_ml_anomaly")
                .withColumn("run_date", load_date)
            )
            n_new = table.append_new(
                alerts, among=table.read().filter(F.col("run_date").isin(*batch_dates))
            )
        log.info("%d new alerts for %s to %s", n_new, batch_dates[0], batch_dates[-1])


def rescore_alerts(features: DataFrame, model: Model, path: str) -> DataFrame:
    """Sync the alert table to exactly the alerts produced by ``model`` and return the changes.

    Each reading with an old or new alert is labelled ``raised``, ``cleared``, ``regraded`` or ``confirmed``.
    Only alerts are joined, not all readings: cleared alerts are rescored from their stored features.
    """
    table = alert_table(features.sparkSession, path, get_key_columns(features))
    table.complete_stopped_merges()
    new_alerts = (
        with_scoring_metadata(score(features, model))
        .filter("is_ml_anomaly")
        .select(table.columns)
    )
    old_alerts = score(
        table.read().withColumnRenamed("severity", "old_severity"), model
    )
    changes = stage(_compare_alerts(old_alerts, new_alerts, table.key))
    stale_alerts = changes.filter(F.col("outcome").isin("cleared", "regraded"))
    table.merge(
        upserts=changes.filter(F.col("outcome") != "cleared"),
        deletes=stale_alerts.select(
            *table.key, F.col("old_severity").alias("severity")
        ),
    )
    return changes.withColumnsRenamed(
        {"severity": "new_severity", "anomaly_score": "new_score"}
    )


@scratch_scope()
def backfill_alerts(
    spark: SparkSession, store: str, model_folder: str, path: str, report: str
) -> DataFrame:
    """Overwrite the table at ``path`` with alerts computed from the JSON files in ``store`` and return it."""
    valid = filter_valid(load_records(spark, store, report))
    features = filter_complete(
        with_features(valid, ["event_time", "file_path", "record_pos"])
    )
    schema = (
        "file_path string, record_pos int, sensor_id string, event_time timestamp, temperature double, "
        "location string, anomaly_score double, severity string"
    )
    table = ParquetTable(spark, path, schema, partition_by=("severity",))
    table.replace(
        score(features, ModelStore(spark, model_folder).newest()).filter(
            "is_ml_anomaly"
        )
    )
    return table.read()


def _compare_alerts(
    old_alerts: DataFrame, new_alerts: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Full outer join old and new alerts, returning ``old_severity``, ``severity`` and ``outcome`` per reading."""
    shared_columns = list(
        dict.fromkeys([*key_columns, "sensor_id", "event_time", "anomaly_score"])
    )
    previous = old_alerts.select(
        "old_severity", F.struct(*shared_columns).alias("_before")
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col("_before")[name]) for name in key_columns
    ]
    joined = new_alerts.join(previous, join_condition, "full").fillna(
        NO_ALERT, ["old_severity", "severity"]
    )
    old = F.col("old_severity")
    new = F.col("severity")
    outcome = (
        F.when(old == NO_ALERT, "raised")
        .when(new == NO_ALERT, "cleared")
        .when(old != new, "regraded")
        .otherwise("confirmed")
    )
    filled = {
        name: F.when(new == NO_ALERT, F.col("_before")[name]).otherwise(F.col(name))
        for name in shared_columns
    }
    return joined.withColumns(filled | {"outcome": outcome}).drop("_before")
