"""Tables of running temperature statistics with one row per sensor, updated incrementally by a stream.

The table doubles as the state store. A batch reads and rewrites only the buckets of the sensors it updates. Each
row records the ID of the last batch merged into it, which makes replays idempotent.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.features import SENSOR_KEY
from emberline.sources.filesystem import JsonState
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import stage
from emberline.streaming.runner import MicroBatch

SENSOR_BUCKETS = 32
INTERNAL_COLUMNS = ("sum_temp", "stream_id", "last_batch", "bucket")

_MERGE_AGGREGATES = {
    "n_readings": F.sum,
    "sum_temp": F.sum,
    "max_temp": F.max,
    "min_temp": F.min,
}


def totals_table(spark: SparkSession, path: str, columns_ddl: str) -> ParquetTable:
    """Return a table for :func:`add_to_totals`. ``columns_ddl`` must include the temperature statistics."""
    schema = f"sensor_id string, {columns_ddl}, sum_temp double, stream_id string, last_batch bigint, bucket int"
    return ParquetTable(spark, path, schema, partition_by=("bucket",))


def temperature_total_aggs() -> list[Column]:
    """Return the ``agg`` expressions that compute the increments to a sensor's temperature totals."""
    return [
        agg("temperature").alias(name)
        for name, agg in (_MERGE_AGGREGATES | {"n_readings": F.count}).items()
    ]


def add_to_totals(
    batch: MicroBatch,
    table: ParquetTable,
    increments: DataFrame,
    folds: Mapping[str, Callable[[Column], Column]],
    derived: Mapping[str, Column],
    n_buckets: int = SENSOR_BUCKETS,
) -> None:
    """Merge ``increments``, one row per sensor, into the running totals.

    ``folds`` maps additional columns to their aggregate functions. ``derived`` columns are computed from the result.

    ``n_buckets`` applies only to a new table, which persists it. Rows written by a stream with a different progress
    directory are replaced rather than merged, since this stream reads its source from the beginning.
    """
    spark, folds = table.spark, _MERGE_AGGREGATES | dict(folds)
    n_buckets = _get_or_initialize(
        JsonState(spark, f"{table.path}/_buckets"), n_buckets
    )
    stream_id = _get_or_initialize(batch.note("stream_id"), uuid.uuid4().hex)
    increments = stage(
        increments.withColumn("bucket", F.pmod(F.hash(*SENSOR_KEY), F.lit(n_buckets)))
    )
    table.complete_stopped_merges()
    buckets = table.partitions_of(increments)
    existing_df = table.read_partitions(buckets).filter(F.col("stream_id") == stream_id)

    is_existing = F.isnotnull("last_batch")
    is_replay = F.max("last_batch") == batch.number
    grouped = existing_df.unionByName(increments, allowMissingColumns=True).groupBy(
        *SENSOR_KEY, "bucket"
    )
    totals_df = grouped.agg(
        *(
            F.when(is_replay, agg(F.when(is_existing, F.col(name))))
            .otherwise(agg(F.col(name)))
            .alias(name)
            for name, agg in folds.items()
        )
    )
    batch_metadata = {"stream_id": F.lit(stream_id), "last_batch": F.lit(batch.number)}
    mean = F.col("sum_temp") / F.col("n_readings")
    table.rewrite(
        buckets, totals_df.withColumns({"avg_temp": mean, **derived, **batch_metadata})
    )


def _get_or_initialize[T](state: JsonState, initial_value: T) -> T:
    """Return the stored value, first writing ``initial_value`` if there is none."""
    if state.read() is None:
        state.write(initial_value)
    return state.read()
