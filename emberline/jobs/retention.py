"""Retention job that limits history growth by rolling up old readings by hour, except around logged faults.

The rollup spans two tables, so each batch is first recorded in a write-ahead journal. Summaries store the ID of the
last applied batch in ``last_move``, and each run completes any unfinished batch before starting a new one.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.grading import is_plausible
from emberline.functions.times import DAY, HOUR, MINUTE, period_start
from emberline.operators.features import SENSOR_KEY
from emberline.operators.readings import READING_ID, with_event_date, with_event_time
from emberline.operators.timeline import filter_during_faults
from emberline.sources.filesystem import JsonState
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import scratch_scope, stage
from emberline.sources.tables import SCHEMAS

RECENT_DAYS = 7
LEAD_TIME = 30 * MINUTE

# As an epoch offset, this exceeds any timestamp a sensor can report.
_UNBOUNDED_DURATION = 10_000 * 366 * DAY
_ROLLUP_AGGREGATES = {
    "n_rows": F.sum,
    "n_valid": F.sum,
    "sum_temp": F.sum,
    "max_temp": F.max,
    "min_temp": F.min,
}


def retained_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of retained raw readings, partitioned by load date."""
    return ParquetTable(
        spark,
        path,
        SCHEMAS["sensor_readings"],
        key=READING_ID,
        partition_by=("load_date",),
    )


def summary_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the rollup table of expired readings: one row per sensor and hour, starting at ``event_time``."""
    schema = (
        "sensor_id string, event_time timestamp, n_rows bigint, n_valid bigint, avg_temp double, max_temp double, "
        "min_temp double, sum_temp double, last_move bigint, event_date date"
    )
    return ParquetTable(spark, path, schema, partition_by=("event_date",))


@scratch_scope()
def run_retention(
    history_path: str, summary_path: str, faults: DataFrame, run_date: datetime.date
) -> None:
    """Roll up and delete readings loaded before the seven-day retention window ending on ``run_date``.

    A sensor's readings are retained from 30 minutes before each of its faults until the fault ends, if ever.
    """
    spark = faults.sparkSession
    history = retained_table(spark, history_path)
    summaries = summary_table(spark, summary_path)
    expiring = ParquetTable(
        spark, f"{history_path}/_retention/expiring", history.schema
    )
    journal = JsonState(spark, f"{history_path}/_retention/journal")

    def apply_batch(batch_id: int) -> None:
        _merge_into_summaries(summaries, expiring.read(), batch_id)
        history.merge(upserts=expiring.read().limit(0), deletes=expiring.read())
        journal.write([batch_id, "done"])

    last_batch_id, status = journal.read([0, "done"])
    if status != "done":
        apply_batch(last_batch_id)
    candidates = history.read().filter(
        F.col("load_date") <= F.date_sub(F.lit(run_date), RECENT_DAYS)
    )
    extended_bounds = {
        "started_at": F.timestamp_micros(F.unix_micros("started_at") - LEAD_TIME),
        "ended_at": F.coalesce(
            "ended_at", F.timestamp_micros(F.lit(_UNBOUNDED_DURATION))
        ),
    }
    exempt = filter_during_faults(
        with_event_time(candidates), faults.withColumns(extended_bounds)
    )
    expiring.replace(candidates.join(exempt, list(READING_ID), "anti"))
    journal.write([last_batch_id + 1, "begun"])
    apply_batch(last_batch_id + 1)


def _merge_into_summaries(
    summaries: ParquetTable, readings: DataFrame, batch_id: int
) -> None:
    valid_temp = F.when(is_plausible(F.col("temperature")), F.col("temperature"))
    hourly_groups = with_event_time(readings).groupBy(
        *SENSOR_KEY, period_start(F.col("event_time"), HOUR).alias("event_time")
    )
    stats = hourly_groups.agg(
        F.count("*"),
        F.count(valid_temp),
        F.sum(valid_temp),
        F.max(valid_temp),
        F.min(valid_temp),
    )
    increments = stage(
        with_event_date(stats.toDF(*SENSOR_KEY, "event_time", *_ROLLUP_AGGREGATES))
    )

    summaries.complete_stopped_merges()
    partitions = summaries.partitions_of(increments)
    existing = summaries.read_partitions(partitions)
    if existing.filter(F.col("last_move") == batch_id).isEmpty():
        grouped = existing.unionByName(increments, allowMissingColumns=True).groupBy(
            *SENSOR_KEY, "event_time", "event_date"
        )
        merged = grouped.agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _ROLLUP_AGGREGATES.items()
            )
        )
        mean = F.try_divide("sum_temp", "n_valid")
        summaries.rewrite(
            partitions,
            merged.withColumns({"avg_temp": mean, "last_move": F.lit(batch_id)}),
        )
