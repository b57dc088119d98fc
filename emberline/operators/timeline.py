"""Temporal joins and aggregations that avoid pairwise row comparisons.

A range join keyed on the sensor is quadratic for high-volume sensors. Instead, both sides are unioned
into one timeline per sensor, and a running aggregate computes each row's result in a single pass.
Inputs are scanned several times, so expensive ones should be staged first.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.times import HOUR, micros_between, period_number
from emberline.operators.features import SENSOR_KEY
from emberline.operators.series import Fold, Series
from emberline.sources.scratch import stage

_CYCLE_HOURS = 1_000


def with_latest_record(
    readings: DataFrame,
    records: DataFrame,
    precedence: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """As-of join: add ``columns`` from the sensor's latest record at or before each reading, or nulls if none exists.

    ``precedence`` lists the record's timestamp column, then tie-breakers. Null sensors and timestamps never match.
    """
    fields = list(dict.fromkeys([*precedence, *columns]))
    distinct_records = stage(
        records.dropna(subset=[*SENSOR_KEY, precedence[0]])
        .select(*SENSOR_KEY, *fields)
        .distinct()
    )
    events = distinct_records.select(*SENSOR_KEY, F.struct(*fields).alias("_record"))
    joined = _sweep_readings(
        readings, events, F.col("_record")[precedence[0]], Fold(F.max, F.col("_record"))
    )
    return joined.select(
        *readings.columns, *[F.col("_found")[name].alias(name) for name in columns]
    )


def filter_near_faults(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Keep readings whose hour overlaps a fault of their sensor, as a cheap prefilter for the exact range check.

    Hour buckets wrap modulo ``_CYCLE_HOURS``, so even a fault with a far-future end adds a bounded number of rows.
    This can cause false positives but never false negatives.
    """
    start_hour, end_hour = (
        period_number(F.col(name), HOUR) for name in ("started_at", "ended_at")
    )
    hours = _filter_valid_intervals(faults).withColumn(
        "_hour",
        F.explode(F.sequence(start_hour, F.least(end_hour, start_hour + _CYCLE_HOURS))),
    )
    fault_buckets = hours.select(
        *SENSOR_KEY, F.pmod("_hour", _CYCLE_HOURS).alias("_hour")
    ).distinct()
    bucketed = readings.withColumn(
        "_hour", F.pmod(period_number(F.col("event_time"), HOUR), _CYCLE_HOURS)
    )
    # Staging gives the buckets a known size, so Spark can decide at planning time whether to shuffle the readings.
    return bucketed.join(stage(fault_buckets), ["_hour", *SENSOR_KEY], "semi").select(
        readings.columns
    )


def filter_during_faults(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Keep readings within any fault interval of their sensor, bounds inclusive. Each reading appears once."""
    intervals = (
        _filter_valid_intervals(faults)
        .select(*SENSOR_KEY, "started_at", "ended_at")
        .distinct()
    )
    candidates = stage(filter_near_faults(readings, faults))
    joined = _sweep_readings(
        candidates, intervals, F.col("started_at"), Fold(F.max, F.col("ended_at"))
    )
    return joined.filter(F.col("event_time") <= F.col("_found")).select(
        readings.columns
    )


def with_upcoming_fault(
    readings: DataFrame, faults: DataFrame, horizon_micros: int, output_col: str
) -> DataFrame:
    """Add ``output_col``: whether a fault of the sensor starts strictly after the reading, within ``horizon_micros``.

    With time buckets of that length, only the last fault start in the reading's bucket and the first
    in the next bucket matter. This allows an equi-join with at most one match per reading.
    """
    started_at = F.col("started_at")
    bucket_offset = F.col("_ahead")
    fault_starts = faults.withColumn("_ahead", F.explode(F.lit([0, 1])))
    fault_buckets = fault_starts.groupBy(
        *SENSOR_KEY,
        (period_number(started_at, horizon_micros) - bucket_offset).alias("_block"),
    ).agg(
        F.max(F.when(bucket_offset == 0, started_at)).alias("_last_start"),
        F.min(F.when(bucket_offset == 1, started_at)).alias("_next_start"),
    )
    bucketed = readings.withColumn(
        "_block", period_number(F.col("event_time"), horizon_micros)
    )
    is_upcoming = (F.col("_last_start") > F.col("event_time")) | (
        micros_between("event_time", "_next_start") <= horizon_micros
    )
    joined = bucketed.join(fault_buckets, ["_block", *SENSOR_KEY], "left")
    return joined.select(
        *readings.columns, F.coalesce(is_upcoming, F.lit(False)).alias(output_col)
    )


def summarize_faults(
    faults: DataFrame,
    readings: DataFrame,
    counts: Mapping[str, Column],
    first_times: Mapping[str, Column],
) -> DataFrame:
    """Return one row per fault, aggregating its sensor's readings over the fault interval, bounds inclusive.

    ``counts`` and ``first_times`` map output columns to conditions, producing the number of matching readings
    and the earliest matching timestamp respectively. Each count is the difference of two running counts,
    so overlapping faults add no extra cost.
    """
    distinct_faults = faults.select(
        "fault_id", *SENSOR_KEY, "started_at", "ended_at"
    ).distinct()
    intervals = _filter_valid_intervals(distinct_faults)
    timeline = _build_timeline(
        (intervals, F.col("started_at"), F.col("fault_id")),
        (
            readings.dropna(subset=[*SENSOR_KEY, "event_time"]),
            F.col("event_time"),
            F.col("reading_id"),
        ),
        (intervals, F.col("ended_at"), F.col("fault_id")),
    )
    aggs = {
        name: Fold(F.sum, F.when(condition, 1).otherwise(0))
        for name, condition in counts.items()
    }
    aggs |= {
        name: Fold(F.min, F.when(condition, F.col("event_time")), backward=True)
        for name, condition in first_times.items()
    }
    endpoints = timeline.running(aggs).filter(F.col("fault_id").isNotNull())
    summaries = endpoints.groupBy("fault_id").agg(
        *[(F.max(name) - F.min(name)).alias(name) for name in counts],
        *[
            F.min(F.when(F.col(name) <= F.col("ended_at"), F.col(name))).alias(name)
            for name in first_times
        ],
    )
    return distinct_faults.join(summaries, "fault_id", "left").fillna(
        0, subset=list(counts)
    )


def find_gaps(intervals: DataFrame, threshold_micros: int) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for gaps over ``threshold_micros`` between a sensor's consecutive intervals.

    Intervals run from ``first_at`` to ``last_at`` and must not overlap. Their number per sensor scales with
    the time range, not the reporting rate, so a plain window is safe from skew.
    """
    gap_start = F.lag("last_at").over(
        Window.partitionBy(*SENSOR_KEY).orderBy("last_at")
    )
    gaps = intervals.select(
        *SENSOR_KEY, gap_start.alias("gap_start"), F.col("first_at").alias("gap_end")
    )
    return gaps.filter(micros_between("gap_start", "gap_end") > threshold_micros)


def _filter_valid_intervals(faults: DataFrame) -> DataFrame:
    return faults.dropna(subset=list(SENSOR_KEY)).filter(
        F.col("started_at") <= F.col("ended_at")
    )


def _sweep_readings(
    readings: DataFrame, events: DataFrame, timestamp: Column, agg: Fold
) -> DataFrame:
    """Add ``_found``, the running aggregate over ``events``, to each reading. Events sort first on timestamp ties."""
    timeline = _build_timeline(
        (events, timestamp, F.xxhash64(*events.columns)),
        (readings, F.col("event_time"), F.col("reading_id")),
    )
    return timeline.running({"_found": agg}).filter(F.col("_side") == 1)


def _build_timeline(*sides: tuple[DataFrame, Column, Column]) -> Series:
    """Union ``(df, timestamp, row_id)`` inputs into a timeline per sensor. Argument order breaks timestamp ties."""
    tagged_dfs = [
        df.withColumns({"_at": timestamp, "_side": F.lit(side), "_id": row_id})
        for side, (df, timestamp, row_id) in enumerate(sides)
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return Series(unioned, SENSOR_KEY, ["_at", "_side", "_id"])
