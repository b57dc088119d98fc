"""Streaming fleet monitoring: current status, five-minute summaries and sensor inactivity notices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE, period_start
from emberline.operators.features import SENSOR_KEY
from emberline.operators.readings import STATISTICS_SCHEMA, temperature_stat_aggs
from emberline.operators.timeline import find_gaps
from emberline.session import run_concurrently
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.topic import MESSAGE_ORDER, TopicSource, decode
from emberline.streaming.ledger import drop_redeliveries, record_deliveries
from emberline.streaming.messages import filter_accepted
from emberline.streaming.ordering import OrderingConfig, Span, run_in_order
from emberline.streaming.runner import MicroBatch, run_stream
from emberline.streaming.totals import (
    SENSOR_BUCKETS,
    add_to_totals,
    temperature_total_aggs,
    totals_table,
)

SUMMARY_WINDOW = 5 * MINUTE
SILENCE_THRESHOLD = 30 * MINUTE

# Name and schema of the state persisted between spans.
_LAST_SEEN_STATE = ("last_heard", "sensor_id string, last_at timestamp")


def status_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of each sensor's running statistics and latest reading."""
    latest_field = "latest struct<event_time: timestamp, msg_partition: int, msg_offset: bigint, temperature: double>"
    return totals_table(
        spark,
        path,
        f"{STATISTICS_SCHEMA}, last_time timestamp, last_temp double, {latest_field}",
    )


def window_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of statistics per sensor and window, partitioned by event date."""
    schema = f"sensor_id string, window_start timestamp, {STATISTICS_SCHEMA}, event_date date"
    return ParquetTable(
        spark,
        path,
        schema,
        key=(*SENSOR_KEY, "window_start"),
        partition_by=("event_date",),
    )


def notice_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of inactivity notices, partitioned by end date. ``resumed_at`` is null for open notices."""
    schema = "sensor_id string, last_heard_at timestamp, resumed_at timestamp, resumed_date date"
    return ParquetTable(
        spark,
        path,
        schema,
        key=(*SENSOR_KEY, "last_heard_at"),
        partition_by=("resumed_date",),
    )


def stream_status(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    progress: str,
    trigger_seconds: float | None = None,
    n_buckets: int = SENSOR_BUCKETS,
) -> None:
    """Update the status table at ``path``. Messages may arrive in any order; event time determines the latest."""

    def prepare_readings(messages: DataFrame) -> DataFrame:
        accepted = filter_accepted(decode(messages.distinct()))
        return accepted.select(
            *SENSOR_KEY, *MESSAGE_ORDER, "received_at", "temperature"
        )

    def process_batch(batch: MicroBatch) -> None:
        latest = F.max(F.struct(*MESSAGE_ORDER, "temperature")).alias("latest")
        increments = (
            drop_redeliveries(batch)
            .groupBy(*SENSOR_KEY)
            .agg(*temperature_total_aggs(), latest)
        )
        derived_columns = {
            "last_time": F.col("latest.event_time"),
            "last_temp": F.col("latest.temperature"),
        }
        run_concurrently(
            spark,
            partial(
                add_to_totals,
                batch,
                status_table(spark, path),
                increments,
                {"latest": F.max},
                derived_columns,
                n_buckets,
            ),
            partial(record_deliveries, batch),
        )

    run_stream(
        source.streams(spark),
        progress,
        process_batch,
        trigger_seconds,
        prepare=prepare_readings,
    )


def stream_window_summaries(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    progress: str,
    trigger_seconds: float | None = None,
    rejects: str | None = None,
) -> None:
    """Append per-sensor statistics for each tumbling window once it closes. Resent readings are deduplicated."""

    def write_span(span: Span) -> None:
        readings = span.rows.select(*SENSOR_KEY, "event_time", "temperature").distinct()
        windows = readings.groupBy(
            *SENSOR_KEY,
            period_start(F.col("event_time"), SUMMARY_WINDOW).alias("window_start"),
        )
        span.write(
            window_table(spark, path),
            windows.agg(*temperature_stat_aggs()),
            "window_start",
        )

    run_in_order(
        spark,
        source,
        progress,
        write_span,
        trigger_seconds,
        rejects,
        order=OrderingConfig(step=SUMMARY_WINDOW),
    )


def stream_silence_notices(
    spark: SparkSession,
    source: TopicSource,
    path: str,
    progress: str,
    trigger_seconds: float | None = None,
    rejects: str | None = None,
) -> None:
    """Open a notice when a sensor is inactive for over 30 minutes of stream time, and close it when it resumes.

    Messages are pre-aggregated to one activity interval per sensor and minute before the shuffle. Those without
    a sensor ID only advance stream time. Open notices have their own partition, so past days are never rewritten.
    """

    def build_intervals(span: Span, messages: DataFrame) -> DataFrame:
        by_minute = messages.groupBy(
            *SENSOR_KEY, period_start(F.col("received_at"), MINUTE).alias("minute")
        )
        intervals = by_minute.agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        return span.batch.carried_in(*_LAST_SEEN_STATE).unionByName(
            intervals.drop("minute"), allowMissingColumns=True
        )

    def get_last_seen(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy(*SENSOR_KEY).agg(F.max("last_at").alias("last_at"))

    def write_span(span: Span) -> None:
        intervals = build_intervals(span, span.rows)
        (stream_time,) = intervals.agg(F.unix_micros(F.max("last_at"))).first()
        inactive_sensors = (
            get_last_seen(intervals)
            .dropna()
            .filter(F.unix_micros("last_at") + SILENCE_THRESHOLD < F.lit(stream_time))
        )
        closed_notices = find_gaps(
            intervals.dropna(subset=list(SENSOR_KEY)), SILENCE_THRESHOLD
        ).toDF(*SENSOR_KEY, "last_heard_at", "resumed_at")
        notices = closed_notices.union(
            inactive_sensors.withColumn("resumed_at", F.lit(None))
        )
        span.write(notice_table(spark, path), notices, "resumed_at", open_ended=True)

    def save_state(span: Span) -> None:
        span.batch.carry_out(
            *_LAST_SEEN_STATE,
            get_last_seen(build_intervals(span, span.rows.filter(span.is_final()))),
        )

    arrival_order = OrderingConfig(
        "received_at", lag=0, reason=lambda: F.lit(None).cast("string")
    )
    run_in_order(
        spark,
        source,
        progress,
        write_span,
        trigger_seconds,
        rejects,
        carry=save_state,
        order=arrival_order,
    )
