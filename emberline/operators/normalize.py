"""Normalize readings from producers with different field names to a common schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.functions.numbers import finite_or_null

NORMALIZED_SCHEMA = (
    "sensor_id string, event_time timestamp, temperature double, humidity double, pressure_hpa double, "
    "location string, device_status string"
)

# Maps producer-specific column names to their normalized names.
COLUMN_ALIASES = {
    "measured_at": "event_time",
    "temperature_celsius": "temperature",
    "humidity_percent": "humidity",
    "location_name": "location",
}


def normalize(readings: DataFrame) -> DataFrame:
    """Conform readings to the normalized schema. Missing columns, NaN and infinite values become null."""
    renamed = readings.withColumnsRenamed(COLUMN_ALIASES)
    columns = []
    for field in StructType.fromDDL(NORMALIZED_SCHEMA):
        value = (
            F.col(field.name)
            if field.name in renamed.columns
            else F.lit(None).cast(field.dataType)
        )
        columns.append(
            (
                finite_or_null(value)
                if field.dataType.typeName() == "double"
                else value
            ).alias(field.name)
        )
    return renamed.select(columns)


def union_origins(readings_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Normalize and union readings from several producers, tagging each row with its ``origin``."""
    tagged = [
        normalize(readings).select(F.lit(origin).alias("origin"), "*")
        for origin, readings in readings_by_origin.items()
    ]
    return reduce(DataFrame.unionByName, tagged)
