"""Day-ahead temperature forecasts based on each sensor's level and daily seasonality."""

import datetime
import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import HOUR, period_number, utc_date
from emberline.operators.features import SENSOR_KEY
from emberline.operators.joins import GROUP_SIZE
from emberline.operators.quantiles import exact_quantiles, overall_quantiles
from emberline.operators.readings import filter_timestamped, filter_valid
from emberline.operators.series import get_last_rows
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

FORECAST_SCHEMA = "sensor_id string, hour_start timestamp, n_train bigint, forecast_temp double, actual_temp double"
HOURS_AHEAD = 24
TRAINING_HOURS = 14 * 24

# Shrinks the seasonal amplitude when a sensor's data covers too few hours of the day to estimate it.
_RIDGE_PENALTY = 0.2
_HUBER_DELTA = 0.5
_IRLS_ITERATIONS = 8


@scratch_scope()
def run_forecast(stored: DataFrame, cutoff: datetime.datetime, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with a 24-hour forecast from ``cutoff``, log the error and return the table.

    Training uses only readings measured before the cutoff and loaded before the cutoff date.
    ``actual_temp`` is the sensor's observed median temperature in the forecast hour.
    """
    cutoff_micros = F.unix_micros(F.lit(cutoff))
    hour = F.col("hour")
    hour_offset = period_number(
        F.timestamp_micros(F.unix_micros("event_time") - cutoff_micros), HOUR
    )
    readings = filter_timestamped(
        filter_valid(stored.dropna(subset=list(SENSOR_KEY)))
    ).withColumn("hour", hour_offset)
    forecasts = _forecast_per_sensor(
        readings.filter((hour < 0) & (F.col("load_date") < utc_date(F.lit(cutoff))))
    )
    holdout = stage(
        readings.filter(hour.between(0, HOURS_AHEAD - 1)).select(
            *SENSOR_KEY, "hour", "temperature"
        )
    )
    actuals = exact_quantiles(holdout, "temperature", [0.5], by=[*SENSOR_KEY, "hour"])

    output_columns = {
        "hour_start": F.timestamp_micros(cutoff_micros + hour * HOUR),
        "forecast_temp": F.least(F.greatest("expected", F.lit(0.001)), F.lit(399.999)),
        "actual_temp": F.col("quantile"),
    }
    table = ParquetTable(stored.sparkSession, path, FORECAST_SCHEMA)
    table.replace(
        forecasts.join(actuals, [*SENSOR_KEY, "hour"], "left").withColumns(
            output_columns
        )
    )

    errors = table.read().select(
        F.abs(F.col("forecast_temp") - F.col("actual_temp")).alias("error")
    )
    log.info(
        "Median absolute error in the hours with readings: %s",
        *overall_quantiles(errors, "error", [0.5])
    )
    return table.read()


def _forecast_per_sensor(training: DataFrame) -> DataFrame:
    """Forecast from hourly medians, returning ``n_train`` and the ``expected`` temperature per sensor and ``hour``."""
    staged = stage(training.select(*SENSOR_KEY, "hour", "temperature"))
    hourly_medians = stage(
        exact_quantiles(staged, "temperature", [0.5], by=[*SENSOR_KEY, "hour"])
    )
    series_agg = F.sort_array(F.collect_list(F.struct("hour", "quantile"))).alias(
        "course"
    )
    sensor_series = (
        get_last_rows(hourly_medians, SENSOR_KEY, ["hour"], TRAINING_HOURS)
        .groupBy(*SENSOR_KEY)
        .agg(series_agg)
    )
    with_counts = sensor_series.join(
        hourly_medians.groupBy(*SENSOR_KEY).agg(F.sum(GROUP_SIZE).alias("n_train")),
        list(SENSOR_KEY),
    )

    @F.arrow_udf("array<double>")
    def forecast_series(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _forecast_seasonal_huber(
                    *(field.to_numpy() for field in series.values.flatten())
                )
                for series in batch
            ]
        )

    forecasts = with_counts.withColumn("ahead", forecast_series("course"))
    return forecasts.select(
        *SENSOR_KEY, "n_train", F.posexplode("ahead").alias("hour", "expected")
    )


def _forecast_seasonal_huber(hours: np.ndarray, medians: np.ndarray) -> np.ndarray:
    """Forecast with an intercept and one daily harmonic, using Huber regression to downweight outliers from faults."""

    def build_design_matrix(hour_offsets: np.ndarray) -> np.ndarray:
        angle = hour_offsets % 24 * (math.tau / 24)
        return np.column_stack(
            [np.ones(len(hour_offsets)), np.sin(angle), np.cos(angle)]
        )

    in_window = hours > hours[-1] - TRAINING_HOURS
    design = build_design_matrix(hours[in_window])
    medians = medians[in_window]
    weights = 1.0
    for _ in range(_IRLS_ITERATIONS):
        weighted = design.T * weights
        coefs = np.linalg.solve(
            weighted @ design + np.diag([0, _RIDGE_PENALTY, _RIDGE_PENALTY]),
            weighted @ medians,
        )
        weights = 1 / np.maximum(np.abs(medians - design @ coefs) / _HUBER_DELTA, 1)
    return build_design_matrix(np.arange(HOURS_AHEAD)) @ coefs
