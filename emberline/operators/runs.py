"""Runs of consecutive readings per sensor (gaps and islands): alert episodes and stuck probes.

A reading continues a run if its predecessor also belongs to one. Only the few readings in runs
need to be sorted; the normal readings between runs are not needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.alerts import worst_score_aggs
from emberline.operators.features import READING_ORDER, SENSOR_KEY
from emberline.operators.series import Fold, Series
from emberline.sources.scratch import stage

# On the logged faults of 1,000 sensors, a threshold of 5 gives 96% recall and 96% precision; 4 gives 82% precision.
MIN_STUCK_READINGS = 5


def group_into_episodes(alerts: DataFrame) -> DataFrame:
    """Aggregate each sensor's consecutive alerts into one row per episode.

    Requires a ``prev_reading_id`` column. Alerts with a null ``event_time`` are dropped.
    """
    return _aggregate_runs(
        alerts.dropna(subset="event_time"),
        ["temperature", "anomaly_score"],
        F.max(F.when(F.col("_starts"), F.col("reading_id"))).alias("first_reading_id"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("n_alerts"),
        F.max("temperature").alias("max_temp"),
        *worst_score_aggs(),
    )


def find_stuck_probes(
    valid_readings: DataFrame,
    min_readings: int = MIN_STUCK_READINGS,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per run in which a sensor repeats a temperature at ``min_readings`` or more distinct times.

    These readings lie in the densest part of the feature space, so an isolation forest does not detect them.
    Duplicates neither extend nor break a run. Pass ``n_rows`` (exact or an upper bound) to avoid a count.
    """
    lags = {
        f"prev_{name}": F.lag(name)
        for name in ("reading_id", "event_time", "temperature")
    }
    lagged = (
        Series(valid_readings, SENSOR_KEY, READING_ORDER, n_rows)
        .look_back(1, lags)
        .dropna(subset="prev_event_time")
    )
    runs = _aggregate_runs(
        lagged.filter(F.col("temperature") == F.col("prev_temperature")),
        ["temperature", "prev_event_time"],
        F.min("prev_event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.max("temperature").alias("temperature"),
        (1 + F.count_if(F.col("event_time") > F.col("prev_event_time"))).alias(
            "n_times"
        ),
    )
    return runs.filter(F.col("n_times") >= min_readings)


def _aggregate_runs(
    run_rows: DataFrame, value_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``value_cols`` per run. ``_starts`` flags the first row of each run."""
    run_rows = stage(
        run_rows.select(*SENSOR_KEY, *READING_ORDER, "prev_reading_id", *value_cols)
    )
    predecessors = run_rows.select(
        F.col("reading_id").alias("prev_reading_id"), F.lit(False).alias("_starts")
    )
    flagged = run_rows.join(predecessors, "prev_reading_id", "left").fillna(
        True, ["_starts"]
    )
    run_number = Fold(F.sum, F.col("_starts").cast("int"))
    numbered = Series(flagged, SENSOR_KEY, READING_ORDER, run_rows.count()).running(
        {"_run": run_number}
    )
    return numbered.groupBy(*SENSOR_KEY, "_run").agg(*aggregates).drop("_run")
