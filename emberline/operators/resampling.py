"""Resampling irregular readings to a one-minute grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE, SECOND, period_number
from emberline.operators.features import SENSOR_KEY

MAX_INTERPOLATION_GAP = 30 * MINUTE


def resample_by_minute(
    readings: DataFrame, max_gap_micros: int = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Resample each sensor's temperature to whole minutes, linearly interpolating gaps up to ``max_gap_micros``.

    Readings with the same timestamp are averaged, and minutes inside longer gaps are omitted. Only each minute's
    first and last points are needed, so window size scales with the time range, not the sensor's reporting rate.
    """
    means = (
        readings.dropna(subset=list(SENSOR_KEY))
        .groupBy(*SENSOR_KEY, "event_time")
        .agg(F.avg("temperature").alias("value"))
    )
    point = F.struct(F.unix_micros("event_time").alias("at"), "value")
    by_minute = means.groupBy(
        *SENSOR_KEY, period_number(F.col("event_time"), MINUTE).alias("minute")
    )
    endpoints = by_minute.agg(F.min(point).alias("first"), F.max(point).alias("last"))
    prev_point = F.lag(F.struct("minute", "last.*")).over(
        Window.partitionBy(*SENSOR_KEY).orderBy("minute")
    )

    gap_micros = F.col("first.at") - F.col("before.at")
    grid_micros = F.col("step") * MINUTE
    can_interpolate = gap_micros <= max_gap_micros
    is_observed = grid_micros == F.col("first.at")
    steps = F.sequence(
        F.when(can_interpolate, F.col("before.minute") + 1).otherwise(F.col("minute")),
        "minute",
    )
    grid = (
        endpoints.withColumn("before", prev_point)
        .withColumn("step", F.explode(steps))
        .filter(is_observed | can_interpolate)
    )
    delta = (
        (F.col("first.value") - F.col("before.value"))
        * (grid_micros - F.col("before.at"))
        / gap_micros
    )
    return grid.select(
        *SENSOR_KEY,
        F.timestamp_micros(grid_micros).alias("grid_time"),
        F.when(is_observed, F.col("first.value"))
        .otherwise(F.col("before.value") + delta)
        .alias("temperature"),
        F.when(is_observed, 0.0).otherwise(gap_micros / SECOND).alias("span_seconds"),
    )
