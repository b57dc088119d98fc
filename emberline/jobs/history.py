"""Jobs that validate, deduplicate, aggregate, resample and upsert historical readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import HOUR, period_start
from emberline.operators.readings import (
    STATISTICS_SCHEMA,
    drop_duplicate_readings,
    filter_invalid,
    filter_timestamped,
    filter_valid,
    get_latest_temperatures,
    temperature_stat_aggs,
    with_event_date,
    with_event_time,
)
from emberline.operators.resampling import resample_by_minute
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import scratch_scope, stage
from emberline.sources.tables import SCHEMAS, repartition_for_parsing
from emberline.sources.topic import MESSAGE_ID, decode


def validate_readings(readings: DataFrame, quarantine_path: str) -> DataFrame:
    """Return valid readings with ``event_time`` and overwrite the quarantine table with the invalid ones."""
    schema = f"{SCHEMAS['sensor_readings']}, reason string"
    ParquetTable(readings.sparkSession, quarantine_path, schema).replace(
        filter_invalid(readings)
    )
    return with_event_time(filter_valid(readings))


def store_deduplicated(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the deduplicated readings and return it."""
    table = ParquetTable(
        readings.sparkSession, path, f"{SCHEMAS['sensor_readings']}, n_copies bigint"
    )
    table.replace(drop_duplicate_readings(readings))
    return table.read()


def store_hourly_history(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with temperature statistics per sensor and UTC hour and return it."""
    table = ParquetTable(
        readings.sparkSession,
        path,
        f"sensor_id string, hour_start timestamp, {STATISTICS_SCHEMA}",
    )
    hour_start = period_start(F.col("event_time"), HOUR).alias("hour_start")
    hourly_groups = filter_timestamped(filter_valid(readings)).groupBy(
        "sensor_id", hour_start
    )
    table.replace(hourly_groups.agg(*temperature_stat_aggs()))
    return table.read()


def store_resampled(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with each sensor's readings resampled to one-minute intervals and return it."""
    resampled = resample_by_minute(filter_timestamped(filter_valid(readings)))
    table = ParquetTable(readings.sparkSession, path, resampled.schema.toDDL())
    table.replace(resampled)
    return table.read()


def history_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the history table, keyed by sensor and event time, with audit columns from each partition's last merge."""
    schema = (
        "sensor_id string, event_time timestamp, temperature double, old_temperature double, "
        "outcome string, event_date date"
    )
    return ParquetTable(
        spark,
        path,
        schema,
        key=("sensor_id", "event_time"),
        partition_by=("event_date",),
    )


def build_history(readings: DataFrame, path: str) -> None:
    """Initialise the history table, keeping the reading with the highest ID per sensor and event time."""
    history = get_latest_temperatures(
        filter_timestamped(filter_valid(readings)), F.col("reading_id")
    )
    audit_columns = {"old_temperature": F.col("temperature"), "outcome": F.lit("kept")}
    history_table(readings.sparkSession, path).replace(
        with_event_date(history).withColumns(audit_columns)
    )


@scratch_scope()
def merge_topic_into_history(deliveries: DataFrame, path: str) -> None:
    """Upsert the topic's readings into the history table, keeping the last received per sensor and event time."""
    table = history_table(deliveries.sparkSession, path)
    table.complete_stopped_merges()
    latest = get_latest_temperatures(
        filter_valid(decode(repartition_for_parsing(deliveries))),
        F.struct("received_at", *MESSAGE_ID),
    )
    old_temp = F.col("old_temperature")
    new_temp = F.col("temperature")
    outcome = (
        F.when(old_temp.isNull(), "inserted")
        .when(new_temp.isNull(), "kept")
        .when(old_temp == new_temp, "confirmed")
        .otherwise("updated")
    )
    incoming = stage(with_event_date(latest))
    partitions = table.partitions_of(incoming)
    join_keys = ["event_time", "sensor_id", "event_date"]
    existing = table.read_partitions(partitions).select(
        *join_keys, F.col("temperature").alias("old_temperature")
    )
    merged = existing.join(incoming, join_keys, "full")
    table.rewrite(
        partitions,
        merged.withColumns(
            {"outcome": outcome, "temperature": F.coalesce(new_temp, old_temp)}
        ),
    )
