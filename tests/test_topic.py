"""Tests for publishing and consuming topic messages."""

import json
import math
from collections import Counter

import pytest

from emberline.plans.ingestion import publish_reading_messages
from emberline.sources import topic
from emberline.sources.tables import SCHEMAS, read_table
from emberline.streaming.ingest import ingest_messages, reading_table
from tests.support import at, make_df, read_rows, collect_sorted_tuples


def message_by_hand(record: dict) -> dict:
    temperature = record["temperature_celsius"]
    measured_at = record["measured_at"]
    return {
        "sensor_id": record["sensor_id"],
        "temperature": (
            round(temperature, 2)
            if temperature is not None and math.isfinite(temperature)
            else None
        ),
        "timestamp": measured_at and measured_at.replace(tzinfo=None).isoformat(),
        "unit": "Celsius",
    }


@pytest.mark.parametrize("archive", ["odd_archive", "small_archive", "empty_archive"])
def test_publishes_each_record_as_json_with_four_fields(spark, request, archive):
    archive = request.getfixturevalue(archive)
    records = read_rows(archive, "device_records")
    messages = publish_reading_messages(spark, archive).collect()
    record_keys = [(record["batch_id"], record["record_id"]) for record in records]
    assert Counter(message[:2] for message in messages) == Counter(record_keys)
    expected_by_key = dict(zip(record_keys, map(message_by_hand, records)))
    for batch_id, record_id, topic_name, payload, *decoded_values in messages:
        expected_fields = expected_by_key[batch_id, record_id]
        assert (topic_name, json.loads(payload), decoded_values) == (
            "temp-data",
            expected_fields,
            list(expected_fields.values()),
        )


def test_consumer_ingests_each_published_message_once(spark, odd_archive, tmp_path):
    records_df = read_table(spark, odd_archive, "device_records")
    output_path, rejects_path, checkpoint_path = (
        str(tmp_path / name) for name in ("readings", "rejects", "progress")
    )
    for publish_count in (1, 2):
        topic.publish_records(records_df, str(tmp_path), "plant")
        ingest_messages(
            spark,
            topic.TopicSource(str(tmp_path / "plant")),
            output_path,
            rejects_path,
            checkpoint_path,
        )
        assert (
            reading_table(spark, output_path).read().count()
            == publish_count * records_df.count()
        )


def test_converts_to_and_from_kafka_records(spark):
    messages_df = make_df(
        spark, [(7, 8, b"{}")], "batch_id bigint, record_id bigint, payload binary"
    )
    assert topic.to_kafka_records(messages_df, "plant").first().asDict(
        recursive=True
    ) == {
        "topic": "plant",
        "value": b"{}",
        "headers": [
            {"key": "batch_id", "value": b"7"},
            {"key": "record_id", "value": b"8"},
        ],
    }
    kafka_df = make_df(
        spark,
        [(b"{}", 3, 9, at())],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    expected_df = make_df(spark, [(3, 9, at(), b"{}")], SCHEMAS["topic_messages"])
    assert topic.from_kafka_records(kafka_df).dtypes == expected_df.dtypes
    assert collect_sorted_tuples(
        topic.from_kafka_records(kafka_df)
    ) == collect_sorted_tuples(expected_df)


def test_parses_bootstrap_servers_from_kafka_uri():
    options = topic.TopicSource(
        "kafka://one.invalid:9092,two.invalid:9092", "plant"
    ).kafka_options()
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "one.invalid:9092,two.invalid:9092",
        "plant",
    )
