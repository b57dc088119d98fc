"""Queries that clean, validate and summarize the stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.jobs import history, retention
from emberline.operators.clipping import compute_clipped_baselines
from emberline.operators.quality import summarize_sensor_quality, find_reporting_gaps
from emberline.operators.readings import (
    filter_invalid,
    filter_timestamped,
    filter_valid,
    temperature_stat_aggs,
    with_event_time,
    with_statistics_text,
)
from emberline.operators.runs import find_stuck_probes
from emberline.operators.sketches import (
    estimate_active_sensors,
    estimate_temperature_quantiles,
)
from emberline.plans.inputs import (
    IDENTITY_COLUMNS,
    load_stored_readings,
    load_valid_readings,
)
from emberline.sources.scratch import scratch_path
from emberline.sources.tables import read_table


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with an in-range temperature and their parsed event time. Quarantine the rest."""
    valid_df = history.validate_readings(
        load_stored_readings(spark, data_dir), scratch_path(spark, "quarantine")
    )
    return valid_df.select(*IDENTITY_COLUMNS, "temperature")


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that fail validation, with the rejection reason."""
    return filter_invalid(load_stored_readings(spark, data_dir))


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent readings, which would distort temperature deltas and moving averages."""
    return history.store_deduplicated(
        load_stored_readings(spark, data_dir), scratch_path(spark, "history")
    )


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, out-of-range and valid temperatures, unparseable timestamps and duplicates per sensor."""
    return summarize_sensor_quality(load_stored_readings(spark, data_dir))


def temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, maximum and minimum of all valid temperatures, as numbers and two-decimal strings."""
    return with_statistics_text(
        load_valid_readings(spark, data_dir).agg(*temperature_stat_aggs())
    )


def temperature_summary_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's temperature statistics over its full history, with its first and last event time."""
    time_range_aggs = [
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    ]
    return (
        load_valid_readings(spark, data_dir)
        .groupBy("sensor_id")
        .agg(*temperature_stat_aggs(), *time_range_aggs)
    )


def hourly_temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature statistics by sensor and UTC hour for long-term analysis."""
    return history.store_hourly_history(
        load_stored_readings(spark, data_dir), scratch_path(spark, "hourly")
    )


def resampled_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperatures to whole minutes, interpolating across gaps of up to 30 minutes."""
    return history.store_resampled(
        load_stored_readings(spark, data_dir), scratch_path(spark, "resampled")
    )


def history_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings older than a week into hourly summaries, except those around faults, and return all tiers."""
    stored_df = load_stored_readings(spark, data_dir)
    base_path = scratch_path(spark, "retention")
    retained_table = retention.retained_table(spark, f"{base_path}/kept")
    summary_table = retention.summary_table(spark, f"{base_path}/hours")
    (latest_load_date,) = stored_df.agg(F.max("load_date")).first()
    retained_table.replace(stored_df)
    retention.run_retention(
        retained_table.path,
        summary_table.path,
        read_table(spark, data_dir, "fault_reports"),
        latest_load_date,
    )
    tier = F.when(
        F.date_diff(F.lit(latest_load_date), "load_date") < retention.RECENT_DAYS,
        "recent",
    ).otherwise("held")
    retained_df = with_event_time(retained_table.read()).withColumns(
        {"tier": tier, "n_rows": F.lit(1).cast("long")}
    )
    combined_df = retained_df.unionByName(
        summary_table.read().withColumn("tier", F.lit("summary")),
        allowMissingColumns=True,
    )
    return combined_df.select(
        "tier",
        *IDENTITY_COLUMNS,
        "temperature",
        "n_rows",
        "n_valid",
        "avg_temp",
        "max_temp",
        "min_temp",
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitoring gaps of more than 30 minutes between a sensor's consecutive valid readings."""
    return find_reporting_gaps(
        filter_timestamped(filter_valid(load_stored_readings(spark, data_dir)))
    )


def stuck_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor reported a constant temperature, a fault that passes range validation."""
    return find_stuck_probes(
        load_valid_readings(spark, data_dir),
        n_rows=load_stored_readings(spark, data_dir).count(),
    )


def reading_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into the history and return it with the merge outcome per sensor and event time."""
    history_path = scratch_path(spark, "history")
    history.build_history(load_stored_readings(spark, data_dir), history_path)
    history.merge_topic_into_history(
        read_table(spark, data_dir, "topic_messages"), history_path
    )
    return history.history_table(spark, history_path).read().drop("event_date")


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for each sensor's typical range and upper tail. Unlike the mean, they are robust to spikes."""
    return estimate_temperature_quantiles(load_valid_readings(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors with valid readings for each load date and its trailing week."""
    return estimate_active_sensors(load_valid_readings(spark, data_dir))


def clipped_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline mean and standard deviation, removing outliers by iterative sigma clipping."""
    return compute_clipped_baselines(load_valid_readings(spark, data_dir))
