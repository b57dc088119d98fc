"""Index of the dates on which each sensor has readings, used to limit daily jobs to the partitions they need.

It has one row per sensor, event date and load date, and is stored in a hidden subdirectory of its table.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.features import SENSOR_DAY_KEY, find_affected_days
from emberline.operators.joins import join_null_safe
from emberline.sources.filesystem import Location
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import stage


def sensor_day_index(spark: SparkSession, table_path: str) -> ParquetTable:
    """Return the sensor-day index for the table at ``table_path``."""
    schema = "sensor_id string, event_date date, load_date date"
    return ParquetTable(
        spark, f"{table_path}/_index/sensor_days", schema, partition_by=("load_date",)
    )


def update_sensor_day_index(index: ParquetTable, readings: DataFrame) -> None:
    """Overwrite the index partitions for all load dates present in ``readings``."""
    index.replace_partitions(readings.select(index.columns).distinct())


def get_readings_with_lookback(
    readings: DataFrame, index: ParquetTable, load_dates: Sequence[datetime.date]
) -> DataFrame:
    """Return the readings for ``load_dates`` (sorted ascending) plus the lookback rows their features need.

    The index is first updated through these dates; earlier loads are assumed unchanged. Only the load dates
    selected from the index are then read, which enables partition pruning on tables partitioned by load date.
    """
    load_date = F.col("load_date")
    first_date = load_dates[0]
    last_date = load_dates[-1]
    watermark_file = Location(index.spark, f"{index.path}/_indexed_until")
    watermark = datetime.date.fromisoformat(watermark_file.read_text() or "1600-01-01")
    update_sensor_day_index(
        index, readings.filter(load_date.between(min(first_date, watermark), last_date))
    )
    watermark_file.write_text(max(last_date, watermark).isoformat())

    entries = index.read().filter(load_date <= last_date)
    affected_days = stage(find_affected_days(entries, load_date >= first_date))
    matching_loads = (
        join_null_safe(entries, affected_days, SENSOR_DAY_KEY, "semi")
        .select(load_date)
        .distinct()
    )
    required_dates = [day for (day,) in matching_loads.collect()]
    return join_null_safe(
        readings.filter(load_date.isin(required_dates)),
        affected_days,
        SENSOR_DAY_KEY,
        "semi",
    )
