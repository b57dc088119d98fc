"""Cleaning and summarising readings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.grading import is_plausible, temperature_defect
from emberline.functions.numbers import hundredths_text
from emberline.functions.reuse import evaluate_once
from emberline.functions.times import parse_time_text, utc_date

STATISTICS_SCHEMA = (
    "n_readings bigint, avg_temp double, max_temp double, min_temp double"
)

READING_ID = ("reading_id",)
# Composite key for readings without an id: content plus duplicate number. It stays stable as later readings arrive.
CONTENT_ID = ("sensor_id", "event_time", "temperature", "copy_no")


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time``, the sensor-reported timestamp, or null if ``timestamp_text`` cannot be parsed."""
    return readings.withColumn("event_time", parse_time_text(F.col("timestamp_text")))


def with_event_date(readings: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_time`` and the partition column of the larger tables."""
    return readings.withColumn("event_date", utc_date(F.col("event_time")))


def filter_timestamped(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop readings where it is null."""
    event_time = evaluate_once(parse_time_text(F.col("timestamp_text")))
    return readings.withColumn("event_time", event_time).filter(
        F.col("event_time").isNotNull()
    )


def filter_valid(readings: DataFrame) -> DataFrame:
    """Return the readings with a plausible temperature."""
    return readings.filter(is_plausible(F.col("temperature")))


def filter_invalid(readings: DataFrame) -> DataFrame:
    """Return the readings that :func:`filter_valid` drops, with the rejection ``reason``."""
    return readings.withColumn(
        "reason", temperature_defect(F.col("temperature"))
    ).filter(F.col("reason").isNotNull())


def temperature_stat_aggs(temperature: Column | str = "temperature") -> list[Column]:
    """Return aggregate expressions for the count, mean, maximum and minimum of non-null temperatures."""
    return [
        F.count(temperature).alias("n_readings"),
        F.avg(temperature).alias("avg_temp"),
        F.max(temperature).alias("max_temp"),
        F.min(temperature).alias("min_temp"),
    ]


def with_statistics_text(summary: DataFrame) -> DataFrame:
    """Add the mean, maximum and minimum formatted to two decimal places for reports."""
    formatted_cols = {
        f"{name}_text": hundredths_text(F.col(f"{name}_temp"))
        for name in ("avg", "max", "min")
    }
    return summary.withColumns(formatted_cols)


def drop_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping each group's earliest-loaded row and its row count as ``n_copies``."""
    dedup_cols = ["sensor_id", "temperature", "timestamp_text"]
    # Encode the order as a single number; a struct would replace the hash aggregation with two sorts.
    load_order = F.unix_date("load_date").cast("decimal(10, 0)") * Decimal(
        2**64
    ) + F.col("reading_id")
    deduplicated = readings.groupBy(dedup_cols).agg(
        F.min_by("reading_id", load_order).alias("reading_id"),
        F.min("load_date").alias("load_date"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated.select("reading_id", *dedup_cols, "load_date", "n_copies")


def get_latest_temperatures(readings: DataFrame, precedence: Column) -> DataFrame:
    """Return the temperature with the highest ``precedence`` for each sensor and event time."""
    grouped = readings.dropna(subset=["sensor_id", "event_time"]).groupBy(
        "event_time", "sensor_id"
    )
    return grouped.agg(F.max_by("temperature", precedence).alias("temperature"))


def get_key_columns(readings: DataFrame) -> tuple[str, ...]:
    """Return the unique key columns: :data:`READING_ID` if present, otherwise :data:`CONTENT_ID`."""
    return READING_ID if "reading_id" in readings.columns else CONTENT_ID
