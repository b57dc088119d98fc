"""Data quality reports on the completeness and timeliness of incoming data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.grading import ON_TIME_SECONDS, temperature_defect
from emberline.functions.numbers import percentage
from emberline.functions.times import MINUTE, period_number, seconds_between
from emberline.operators.quantiles import exact_quantiles
from emberline.operators.readings import with_event_time
from emberline.operators.timeline import find_gaps
from emberline.sources.scratch import stage
from emberline.sources.topic import MESSAGE_ID, decode

REPORTING_GAP = 30 * MINUTE


def summarize_sensor_quality(readings: DataFrame) -> DataFrame:
    """Count missing, out-of-range, valid and duplicate readings, and unparseable timestamps, per sensor."""
    deduplicated = readings.groupBy(
        "sensor_id", "temperature", "timestamp_text"
    ).count()
    defect = temperature_defect(F.col("temperature"))
    conditions = {
        "n_rows": F.lit(True),
        **{f"n_{kind}": defect == kind for kind in ("missing", "too_low", "too_high")},
        "n_valid": defect.isNull(),
        "n_bad_time": F.col("event_time").isNull(),
    }
    count_aggs = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    report = (
        with_event_time(deduplicated)
        .groupBy("sensor_id")
        .agg(*count_aggs, F.sum(F.col("count") - 1).alias("n_resent"))
    )
    return report.withColumn("valid_pct", percentage(F.col("n_valid"), F.col("n_rows")))


def find_reporting_gaps(
    readings: DataFrame, threshold_micros: int = REPORTING_GAP
) -> DataFrame:
    """Find gaps longer than ``threshold_micros`` between consecutive readings of each sensor.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled.
    """
    buckets = readings.dropna(subset="sensor_id").groupBy(
        "sensor_id", period_number(F.col("event_time"), threshold_micros)
    )
    intervals = buckets.agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
    )
    return find_gaps(intervals, threshold_micros).withColumn(
        "gap_seconds", seconds_between("gap_start", "gap_end")
    )


def summarize_topic_health(deliveries: DataFrame) -> DataFrame:
    """Report redeliveries, missing offsets, malformed and late messages, and median delay per topic partition."""
    decoded = decode(deliveries.groupBy(deliveries.columns).count())
    delay = seconds_between("event_time", "received_at").alias("delay")
    messages = stage(decoded.select(*MESSAGE_ID, "count", "well_formed", delay))
    counts = messages.groupBy("msg_partition").agg(
        F.sum("count").alias("n_deliveries"),
        F.count("*").alias("n_messages"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count("*")).alias(
            "n_missing_offsets"
        ),
        F.count_if(~F.col("well_formed")).alias("n_malformed"),
        F.count_if(F.col("delay") > ON_TIME_SECONDS).alias("n_late"),
    )
    quantiles = exact_quantiles(messages, "delay", [0.5], by=["msg_partition"])
    medians = quantiles.select(
        "msg_partition", F.col("quantile").alias("median_delay_seconds")
    )
    return counts.join(medians, "msg_partition", "left")
