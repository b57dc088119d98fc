"""Filter and summarize temperature, humidity and pressure measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.grading import is_plausible
from emberline.functions.numbers import finite_or_null
from emberline.operators.readings import temperature_stat_aggs, with_event_date

CLIMATE_MEASURES = ("temperature_celsius", "humidity_percent", "pressure_hpa")


def filter_complete_measurements(device_records: DataFrame) -> DataFrame:
    """Keep records with a plausible temperature and finite humidity and pressure."""
    temperature, humidity, pressure = map(F.col, CLIMATE_MEASURES)
    both_finite = (
        finite_or_null(humidity).isNotNull() & finite_or_null(pressure).isNotNull()
    )
    return device_records.filter(is_plausible(temperature) & both_finite)


def summarize_climate_by_location(records: DataFrame) -> DataFrame:
    """Aggregate records by location and UTC day.

    Returns record and sensor counts, statistics of plausible temperatures, and mean humidity and pressure.
    """
    temperature = F.col("temperature")
    grouped = with_event_date(records).groupBy("location", "event_date")
    return grouped.agg(
        F.count("*").alias("n_records"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        *temperature_stat_aggs(F.when(is_plausible(temperature), temperature)),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("pressure_hpa").alias("avg_pressure_hpa"),
    )
