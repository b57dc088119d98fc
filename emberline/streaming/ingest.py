"""Idempotent ingestion: store each topic message once, regardless of delivery order or redeliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import seconds_between
from emberline.operators.readings import filter_valid
from emberline.session import run_concurrently
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.tables import repartition_for_parsing
from emberline.sources.topic import TopicSource, decode
from emberline.streaming.ledger import append_unseen, message_table
from emberline.streaming.messages import time_rejection_reason
from emberline.streaming.runner import MicroBatch, run_stream


def reading_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of decoded, well-formed messages."""
    columns = "received_at timestamp, sensor_id string, temperature double, event_time timestamp, unit string"
    return message_table(spark, path, columns)


def malformed_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of messages that are not a single JSON object, with their raw payloads."""
    return message_table(spark, path, "received_at timestamp, payload binary")


def untimely_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of plausible readings rejected for their event time, retained for backfills."""
    columns = (
        "sensor_id string, event_time timestamp, received_at timestamp, temperature double, "
        "delay_seconds double, reason string"
    )
    return message_table(spark, path, columns)


def ingest_messages(
    spark: SparkSession,
    source: TopicSource,
    readings_path: str,
    rejects: str,
    progress: str,
    trigger_seconds: float | None = None,
) -> None:
    """Append well-formed messages to the table at ``readings_path`` and all others to the one at ``rejects``."""

    def deduplicate_and_decode(messages: DataFrame) -> DataFrame:
        decoded = decode(messages.distinct()).drop("timestamp_text")
        return decoded.withColumn(
            "payload", F.when(~F.col("well_formed"), F.col("payload"))
        )

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            spark,
            partial(
                append_unseen,
                reading_table(spark, readings_path),
                batch.rows.filter("well_formed"),
            ),
            partial(
                append_unseen,
                malformed_table(spark, rejects),
                batch.rows.filter(~F.col("well_formed")),
            ),
        )

    run_stream(
        source.streams(spark),
        progress,
        process_batch,
        trigger_seconds,
        prepare=deduplicate_and_decode,
    )


def divert_untimely(
    spark: SparkSession,
    source: TopicSource,
    rejects: str,
    progress: str,
    trigger_seconds: float | None = None,
) -> None:
    """Append plausible readings that are late, early or missing an event time to the table at ``rejects``."""

    def filter_untimely(messages: DataFrame) -> DataFrame:
        rejection_columns = {
            "delay_seconds": seconds_between("event_time", "received_at"),
            "reason": time_rejection_reason(),
        }
        valid_readings = filter_valid(decode(repartition_for_parsing(messages))).drop(
            "payload"
        )
        return (
            valid_readings.withColumns(rejection_columns)
            .dropna(subset="reason")
            .distinct()
        )

    def process_batch(batch: MicroBatch) -> None:
        append_unseen(untimely_table(spark, rejects), batch.rows)

    run_stream(
        source.streams(spark),
        progress,
        process_batch,
        trigger_seconds,
        prepare=filter_untimely,
    )
