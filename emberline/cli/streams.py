"""CLI commands for streaming jobs."""

from pyspark.sql import SparkSession

from emberline.sources.tables import read_with_table_schema
from emberline.sources.topic import TopicSource, spool_by_arrival
from emberline.streaming import (
    accounting,
    detection,
    end_to_end,
    features,
    ingest,
    landed,
    monitoring,
)
from emberline.streaming.totals import SENSOR_BUCKETS

Seconds = float | None


def replay(spark: SparkSession, messages: str, output: str) -> None:
    """Write retained messages in arrival order, for use as a source by the streaming commands."""
    spool_by_arrival(read_with_table_schema(spark, messages, "topic_messages"), output)


def topic_to_alerts(spark: SparkSession, source: TopicSource, root: str) -> None:
    """Consume all available messages, compute features, train a detector and write the alerts."""
    end_to_end.run_topic_to_alerts(spark, source, root)


def stream_ingest(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    rejects: str,
    progress: str,
    every: Seconds = None,
) -> None:
    """Ingest each message exactly once, quarantining malformed messages."""
    ingest.ingest_messages(spark, source, output, rejects, progress, every)


def stream_late(
    spark: SparkSession,
    source: TopicSource,
    rejects: str,
    progress: str,
    every: Seconds = None,
) -> None:
    """Quarantine readings that are late, future-dated or missing a timestamp."""
    ingest.divert_untimely(spark, source, rejects, progress, every)


def stream_features(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    progress: str,
    every: Seconds = None,
    rejects: str | None = None,
) -> None:
    """Compute per-sensor features in event-time order."""
    features.stream_features(spark, source, output, progress, every, rejects)


def stream_alerts(
    spark: SparkSession,
    source: TopicSource,
    model: str,
    alerts: str,
    rejects: str,
    progress: str,
    every: Seconds = None,
) -> None:
    """Generate alerts with the latest saved model."""
    detection.stream_alerts(spark, source, model, alerts, rejects, progress, every)


def stream_outcomes(
    spark: SparkSession,
    source: TopicSource,
    model: str,
    root: str,
    progress: str,
    every: Seconds = None,
) -> None:
    """Write each message as an alert, a normal reading or a quarantined record."""
    accounting.stream_outcomes(spark, source, model, root, progress, every)


def stream_scores(
    spark: SparkSession,
    source: TopicSource,
    model: str,
    output: str,
    progress: str,
    every: Seconds = None,
    rejects: str | None = None,
) -> None:
    """Score each message with the model that was active when it was received."""
    detection.stream_scores(spark, source, model, output, progress, every, rejects)


def stream_retraining(
    spark: SparkSession,
    source: TopicSource,
    model: str,
    output: str,
    progress: str,
    every: Seconds = None,
    rejects: str | None = None,
) -> None:
    """Score each message with a model that the stream retrains daily."""
    detection.stream_scores_with_retraining(
        spark, source, model, output, progress, every, rejects
    )


def stream_status(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    progress: str,
    every: Seconds = None,
    buckets: int = SENSOR_BUCKETS,
) -> None:
    """Maintain each sensor's current temperature and running statistics."""
    monitoring.stream_status(spark, source, output, progress, every, buckets)


def stream_windows(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    progress: str,
    every: Seconds = None,
    rejects: str | None = None,
) -> None:
    """Publish five-minute window aggregates per sensor."""
    monitoring.stream_window_summaries(spark, source, output, progress, every, rejects)


def stream_silences(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    progress: str,
    every: Seconds = None,
    rejects: str | None = None,
) -> None:
    """Emit a notification when a sensor stops or resumes reporting."""
    monitoring.stream_silence_notices(spark, source, output, progress, every, rejects)


def stream_files(
    spark: SparkSession,
    store: str,
    output: str,
    rejects: str,
    progress: str,
    every: Seconds = None,
    buckets: int = SENSOR_BUCKETS,
) -> None:
    """Incrementally update the store's per-sensor summary as files land."""
    landed.stream_store_summary(spark, store, output, rejects, progress, every, buckets)


COMMANDS = (
    replay,
    topic_to_alerts,
    stream_ingest,
    stream_late,
    stream_features,
    stream_alerts,
    stream_outcomes,
    stream_scores,
    stream_retraining,
    stream_status,
    stream_windows,
    stream_silences,
    stream_files,
)
