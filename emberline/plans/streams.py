"""Queries that run a streaming job over the whole archive and return its output table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE
from emberline.operators.features import FEATURES
from emberline.sources.scratch import scratch_path
from emberline.sources.tables import read_table, table_path
from emberline.sources.topic import MESSAGE_ID, TopicSource, spool_by_arrival
from emberline.streaming import (
    accounting,
    detection,
    features,
    ingest,
    landed,
    monitoring,
)
from emberline.streaming.end_to_end import run_topic_to_alerts
from emberline.streaming.totals import INTERNAL_COLUMNS


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each well-formed topic message exactly once and quarantine malformed messages."""
    root = scratch_path(spark, "ingest")
    ingest.ingest_messages(
        spark,
        _unordered_source(data_dir),
        f"{root}/readings",
        f"{root}/rejects",
        f"{root}/progress",
    )
    return ingest.reading_table(spark, f"{root}/readings").read().drop("received_date")


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings retained for backfill because they are late, early or missing an event time."""
    root = scratch_path(spark, "untimely")
    ingest.divert_untimely(
        spark, _unordered_source(data_dir), f"{root}/rejects", f"{root}/progress"
    )
    return ingest.untimely_table(spark, f"{root}/rejects").read().drop("received_date")


def topic_to_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the topic-to-alerts pipeline and return every usable message with its score and severity."""
    scored = run_topic_to_alerts(
        spark, _unordered_source(data_dir), scratch_path(spark, "flow")
    )
    return scored.select(
        *MESSAGE_ID, "sensor_id", "event_time", *FEATURES, "anomaly_score", "severity"
    )


def stream_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for accepted messages in event-time order, even when they arrive out of order."""
    source, root = _prepare_replay(spark, data_dir)
    features.stream_features(spark, source, f"{root}/features", f"{root}/progress")
    return (
        features.live_feature_table(spark, f"{root}/features").read().drop("event_date")
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with the latest saved model and return the alerts."""
    source, root = _prepare_replay(spark, data_dir)
    detection.stream_alerts(
        spark,
        source,
        data_dir,
        f"{root}/alerts",
        f"{root}/quarantine",
        f"{root}/progress",
    )
    return detection.live_alert_table(spark, f"{root}/alerts").read().drop("event_date")


def stream_message_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's outcome when odd-numbered topic partitions lag the others by 30 minutes."""
    root = scratch_path(spark, "ledger")
    messages = read_table(spark, data_dir, "topic_messages")
    (partitions,) = messages.agg(F.collect_set("msg_partition")).first()
    lagged_source = spool_by_arrival(
        messages, f"{root}/topic", lag=F.pmod("msg_partition", F.lit(2)) * (30 * MINUTE)
    )
    source = replace(lagged_source, partitions=tuple(partitions))
    accounting.stream_outcomes(spark, source, data_dir, root, f"{root}/progress")
    return accounting.read_outcomes(spark, root)


def stream_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with the saved model that was active when it was received."""
    source, root = _prepare_replay(spark, data_dir)
    detection.stream_scores(
        spark, source, data_dir, f"{root}/scores", f"{root}/progress"
    )
    return _read_scored_messages(spark, f"{root}/scores")


def stream_online_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's messages with a model that the streaming job trains on the preceding week."""
    source, root = _prepare_replay(spark, data_dir)
    detection.stream_scores_with_retraining(
        spark, source, f"{root}/models", f"{root}/scores", f"{root}/progress"
    )
    return _read_scored_messages(spark, f"{root}/scores")


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest temperature and running statistics."""
    root = scratch_path(spark, "status")
    monitoring.stream_status(
        spark, _unordered_source(data_dir), f"{root}/status", f"{root}/progress"
    )
    return (
        monitoring.status_table(spark, f"{root}/status")
        .read()
        .drop("latest", *INTERNAL_COLUMNS)
    )


def stream_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's temperatures over five-minute windows."""
    source, root = _prepare_replay(spark, data_dir)
    monitoring.stream_window_summaries(
        spark, source, f"{root}/windows", f"{root}/progress"
    )
    return monitoring.window_table(spark, f"{root}/windows").read().drop("event_date")


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting gaps longer than 30 minutes, with the time the sensor resumed, if any."""
    source, root = _prepare_replay(spark, data_dir)
    monitoring.stream_silence_notices(
        spark, source, f"{root}/notices", f"{root}/progress"
    )
    return monitoring.notice_table(spark, f"{root}/notices").read().drop("resumed_date")


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the historical per-sensor summary incrementally as files are ingested."""
    root = scratch_path(spark, "landed")
    store_path = table_path(data_dir, "landed_files")
    landed.stream_store_summary(
        spark, store_path, f"{root}/summary", f"{root}/unreadable", f"{root}/progress"
    )
    return (
        landed.file_summary_table(spark, f"{root}/summary")
        .read()
        .drop(*INTERNAL_COLUMNS)
    )


def _unordered_source(data_dir: str) -> TopicSource:
    return TopicSource(table_path(data_dir, "topic_messages"))


def _prepare_replay(spark: SparkSession, data_dir: str) -> tuple[TopicSource, str]:
    """Return a source that replays the archived topic in arrival order, and a scratch output directory."""
    root = scratch_path(spark, "replay")
    return (
        spool_by_arrival(
            read_table(spark, data_dir, "topic_messages"), f"{root}/topic"
        ),
        root,
    )


def _read_scored_messages(spark: SparkSession, path: str) -> DataFrame:
    scored = detection.live_score_table(spark, path).read()
    return scored.select(
        *MESSAGE_ID,
        "sensor_id",
        "event_time",
        "received_at",
        "model_id",
        "anomaly_score",
        "severity",
    )
