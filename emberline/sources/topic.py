"""Message format, readers and writers for the readings topic, backed by Kafka or a Parquet directory."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.json_text import to_json_object, with_json_object
from emberline.functions.numbers import round_hundredths
from emberline.functions.times import iso_text, parse_time_text
from emberline.session import get_shuffle_parallelism
from emberline.sources.filesystem import Location
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.tables import (
    SCHEMAS,
    as_stream_path,
    parquet_stream_reader,
    repartition_for_parsing,
)

# Default topic name and the temperature unit included in every message.
DEFAULT_TOPIC = "temp-data"
UNIT = "Celsius"

PAYLOAD_FIELDS = "sensor_id string, temperature double, timestamp string, unit string"
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("event_time", *MESSAGE_ID)

_KAFKA_SCHEME = "kafka://"
_ARRIVAL_RANGE = "arrival_range"


@dataclass(frozen=True)
class TopicSource:
    """A topic to consume: ``kafka://host:port``, or a directory of Parquet files in the archive layout.

    The batch limits keep a backlog from becoming one huge micro-batch. Ordered streams wait for the slowest
    partition, plus ``max_disorder_seconds`` for out-of-order messages within a partition. They stop waiting
    for an idle partition once the others are ``max_idle_seconds`` ahead of it. Partitions listed in
    ``partitions`` hold back the watermark from the start and never time out.
    """

    location: str
    topic: str = DEFAULT_TOPIC
    max_messages_per_batch: int = 50_000_000
    max_files_per_batch: int = 200
    max_disorder_seconds: int = 120
    max_idle_seconds: int = 3600
    partitions: tuple[int, ...] = ()

    def streams(self, spark: SparkSession) -> Iterator[DataFrame]:
        """Yield streaming DataFrames of ``msg_partition``, ``msg_offset``, ``received_at`` and ``payload``.

        A replay yields one stream per arrival range, to be processed sequentially. Other sources yield one stream.
        """
        if self.location.startswith(_KAFKA_SCHEME):
            # Setting minPartitions above the topic's partition count splits a skewed partition across tasks.
            reader = spark.readStream.format("kafka").option(
                "minPartitions", get_shuffle_parallelism(spark)
            )
            yield from_kafka_records(reader.options(**self.kafka_options()).load())
        elif range_paths := Location(
            spark, f"{self.location}/{_ARRIVAL_RANGE}=*"
        ).matches():
            for range_path in sorted(
                range_paths, key=lambda path: int(path.rpartition("=")[2])
            ):
                yield parquet_stream_reader(spark, "topic_messages").parquet(
                    as_stream_path(range_path)
                )
        else:
            reader = parquet_stream_reader(spark, "topic_messages").option(
                "maxFilesPerTrigger", self.max_files_per_batch
            )
            yield reader.parquet(as_stream_path(self.location))

    def kafka_options(self) -> dict[str, str | int]:
        """Return the Kafka connector options. A new stream starts from the earliest retained offset."""
        return {
            "kafka.bootstrap.servers": self.location.removeprefix(_KAFKA_SCHEME),
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to this library's message schema."""
    return records.select("partition", "offset", "timestamp", "value").toDF(
        *MESSAGE_ID, "received_at", "payload"
    )


def spool_by_arrival(
    messages: DataFrame, spool_path: str, min_ranges: int = 2, lag: Column | int = 0
) -> TopicSource:
    """Write archived messages unchanged, partitioned into equal ``received_at`` ranges that each replay as one batch.

    ``lag`` delays a message by that many microseconds to simulate a slow partition.
    """
    arrival_micros = F.unix_micros("received_at") + lag
    n_messages, min_micros, max_micros = messages.agg(
        F.count("*"), F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    n_ranges = max(
        math.ceil(n_messages / TopicSource.max_messages_per_batch), min_ranges
    )
    range_id = (
        F.floor(
            (arrival_micros - min_micros) / ((max_micros - min_micros) // n_ranges + 1)
        )
        if n_messages
        else F.lit(0)
    )
    partitioned = messages.withColumn(_ARRIVAL_RANGE, range_id).hint(
        "rebalance", _ARRIVAL_RANGE, "msg_partition"
    )
    partitioned.write.partitionBy(_ARRIVAL_RANGE).parquet(spool_path)
    return TopicSource(spool_path)


def decode(messages: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the parsed payload fields. Missing or mistyped fields are null.

    A payload is well formed if it is exactly one JSON object in valid UTF-8.
    """
    parsed = with_json_object(
        messages, "body", F.col("payload").cast("string"), PAYLOAD_FIELDS
    )
    decoded = F.struct(
        F.col("body").isNotNull().alias("well_formed"),
        "body.sensor_id",
        "body.temperature",
        F.col("body.timestamp").alias("timestamp_text"),
        parse_time_text(F.col("body.timestamp")).alias("event_time"),
        "body.unit",
    )
    # The inline generator blocks predicate pushdown, which would re-parse the timestamp in every filter.
    return parsed.select(*messages.columns, F.inline(F.array(decoded)))


def encode(records: DataFrame) -> DataFrame:
    """Serialize each device record to a JSON ``payload``, keeping its ``batch_id`` and ``record_id``."""
    body = to_json_object(
        "sensor_id",
        round_hundredths(F.col("temperature_celsius")).alias("temperature"),
        iso_text(F.col("measured_at")).alias("timestamp"),
        F.lit(UNIT).alias("unit"),
    )
    return records.select("batch_id", "record_id", body.cast("binary").alias("payload"))


def to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    """Build rows for the Kafka sink. They have no key, so a high-volume sensor is spread across all partitions."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("batch_id", "record_id")
    ]
    return messages.select(F.lit(topic), "payload", F.array(*headers)).toDF(
        "topic", "value", "headers"
    )


def topic_folder(spark: SparkSession, sink: str, topic: str) -> ParquetTable:
    """Return a Parquet table that emulates a Kafka topic. :class:`TopicSource` can consume it."""
    schema = (
        f"{SCHEMAS['topic_messages']}, topic string, batch_id bigint, record_id bigint"
    )
    return ParquetTable(spark, f"{sink}/{topic}", schema)


def publish_records(records: DataFrame, sink: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish one message per device record to ``kafka://host:port`` or a directory, blocking until delivered."""
    messages = encode(repartition_for_parsing(records))
    if sink.startswith(_KAFKA_SCHEME):
        options = {
            "kafka.bootstrap.servers": sink.removeprefix(_KAFKA_SCHEME),
            "kafka.acks": "all",
        }
        to_kafka_records(messages, topic).write.format("kafka").options(
            **options
        ).save()
        return
    table = topic_folder(records.sparkSession, sink, topic)
    (next_offset,) = (
        table.read().agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0))).first()
    )
    envelope = {
        "topic": F.lit(topic),
        "msg_partition": F.spark_partition_id(),
        "msg_offset": F.monotonically_increasing_id() + next_offset,
        "received_at": F.current_timestamp(),
    }
    table.append(messages.withColumns(envelope))
