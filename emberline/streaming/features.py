"""Streaming per-sensor features, computed with the same operator as the batch pipeline.

Spans are consecutive in event time, so the only state between them is the last two readings per sensor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.features import (
    DERIVED_SCHEMA,
    LOOKBACK_ROWS,
    SENSOR_KEY,
    with_features,
)
from emberline.operators.series import get_last_rows
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.topic import MESSAGE_ID, MESSAGE_ORDER, TopicSource
from emberline.streaming.ordering import Span, run_in_order

READING_SCHEMA = "msg_partition int, msg_offset bigint, sensor_id string, event_time timestamp, temperature double"

_RECENT_READINGS_STATE = ("recent_readings", READING_SCHEMA)


def live_feature_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the feature table for the topic's readings, partitioned by event date."""
    schema = f"{READING_SCHEMA}, {DERIVED_SCHEMA}, event_date date"
    return ParquetTable(
        spark, path, schema, key=MESSAGE_ID, partition_by=("event_date",)
    )


def stream_features(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    progress: str,
    trigger_seconds: float | None = None,
    rejects: str | None = None,
) -> None:
    """Append the features of every accepted message to the table at ``path``."""

    def write_span(span: Span) -> None:
        span.write(live_feature_table(spark, path), compute_span_features(span))

    run_in_order(
        spark,
        source,
        progress,
        write_span,
        trigger_seconds,
        rejects,
        carry=carry_recent_readings,
    )


def compute_span_features(span: Span) -> DataFrame:
    """Compute features for the span's messages. The stream must use :func:`carry_recent_readings`."""
    return with_features(_with_recent_readings(span), MESSAGE_ORDER).filter(
        F.isnotnull("received_at")
    )


def carry_recent_readings(span: Span) -> None:
    """Save each sensor's last two finalized readings as state for the next span."""
    finalized = _with_recent_readings(span).filter(span.is_final())
    span.batch.carry_out(
        *_RECENT_READINGS_STATE,
        get_last_rows(finalized, SENSOR_KEY, MESSAGE_ORDER, LOOKBACK_ROWS),
    )


def recent_readings(span: Span) -> DataFrame:
    """Return each sensor's last two accepted readings before the span."""
    return span.batch.carried_in(*_RECENT_READINGS_STATE)


def _with_recent_readings(span: Span) -> DataFrame:
    return recent_readings(span).unionByName(span.rows, allowMissingColumns=True)
