"""Approximate aggregates using mergeable sketches, whose size does not depend on the number of readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_BAND_ACCURACY = 1_000
_SKETCH_BITS = 14
_WEEK_DAYS = 7


def estimate_temperature_quantiles(valid_readings: DataFrame) -> DataFrame:
    """Return each sensor's reading count and approximate temperature quantiles, with at most 0.1% rank error."""
    sketch = F.percentile_approx(
        "temperature", list(BAND_QUANTILES.values()), _BAND_ACCURACY
    )
    quantiles = [sketch[index].alias(name) for index, name in enumerate(BAND_QUANTILES)]
    return valid_readings.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"), *quantiles
    )


def estimate_active_sensors(valid_readings: DataFrame) -> DataFrame:
    """Return the reading count and approximate daily and trailing seven-day distinct sensor counts per load date.

    Each daily HyperLogLog sketch (standard error under 1%) is merged into the seven windows that contain that day.
    """
    # Hash the ids because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), _SKETCH_BITS)
    # Union the sketch with itself: a merged sketch estimates from its registers alone, independent of row order.
    daily_aggs = [
        F.count("*").alias("n_readings"),
        F.hll_union(sketch, sketch).alias("sketch"),
    ]
    daily_sketches = (
        valid_readings.dropna(subset="sensor_id").groupBy("load_date").agg(*daily_aggs)
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(_WEEK_DAYS - 1)))
    )
    is_same_day = F.col("age") == 0
    totals = exploded.groupBy(F.date_add("load_date", "age").alias("load_date")).agg(
        F.max(F.when(is_same_day, F.col("n_readings"))).alias("n_readings"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
            "sensors_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors_week"),
    )
    return totals.dropna(subset="n_readings")
