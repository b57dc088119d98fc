"""Ingestion queries for CSV exports, topic messages and device records."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.normalize import union_origins
from emberline.operators.quality import summarize_topic_health
from emberline.sources import topic
from emberline.sources.csv_files import read_sensor_csv
from emberline.sources.landed_records import read_records
from emberline.sources.scratch import scratch_path
from emberline.sources.tables import read_table, table_path


def csv_readings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported CSV lines into typed readings. An invalid field becomes null without affecting the others."""
    return read_sensor_csv(spark, table_path(data_dir, "csv_lines")).drop("timestamp")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and decode the retained topic messages. Malformed messages are kept with null fields."""
    return topic.decode(read_table(spark, data_dir, "topic_messages").distinct()).drop(
        "payload", "timestamp_text"
    )


def publish_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish device records to a folder that simulates the broker, then read back and decode the messages."""
    sink_path = scratch_path(spark, "broker")
    topic.publish_records(read_table(spark, data_dir, "device_records"), sink_path)
    messages_df = topic.topic_folder(spark, sink_path, topic.DEFAULT_TOPIC).read()
    return topic.decode(
        messages_df.select("batch_id", "record_id", "topic", "payload")
    ).drop("well_formed", "event_time")


def normalized_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings from all four sources into a common schema, with ``origin`` identifying the source."""
    dfs_by_origin = {
        "csv": csv_readings_scan(spark, data_dir),
        "topic": decode_messages(spark, data_dir).filter("well_formed"),
        "file": read_records(spark, table_path(data_dir, "landed_files")),
        "device": read_table(spark, data_dir, "device_records"),
    }
    return union_origins(dfs_by_origin)


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, missing offsets, malformed and late messages, and median delay per topic partition."""
    return summarize_topic_health(read_table(spark, data_dir, "topic_messages"))
