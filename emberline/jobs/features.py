"""Jobs that build, load and maintain stored features."""

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.jobs.sensor_days import update_sensor_day_index, sensor_day_index
from emberline.operators.features import (
    DERIVED_SCHEMA,
    FEATURES,
    SENSOR_DAY_KEY,
    find_affected_days,
    compute_incremental_features,
    is_complete,
    filter_complete,
    with_copy_number,
    with_features,
    with_features_by_content,
)
from emberline.operators.joins import join_null_safe
from emberline.operators.readings import filter_valid, with_event_date, with_event_time
from emberline.operators.series import get_sort_partition_count
from emberline.sources.csv_files import (
    read_feature_folder,
    read_sensor_csv,
    write_feature_folder,
)
from emberline.sources.parquet_table import ParquetTable, would_write_small_files
from emberline.sources.scratch import scratch_scope, stage, stage_with_counts

log = logging.getLogger(__name__)

_ROWS_SAMPLED_FOR_LAYOUT = 100_000


class LoadedMatrix(NamedTuple):
    """Usable rows loaded from a feature directory, with the total and usable row counts."""

    rows: DataFrame
    n_loaded: int
    n_usable: int


@scratch_scope()
def run_csv_feature_job(spark: SparkSession, source: str, feature_folder: str) -> None:
    """Compute features from the sensor CSV files at ``source`` and write them as CSV, overwriting existing output."""
    readings = read_sensor_csv(spark, source).select(
        "sensor_id", "temperature", "timestamp", "event_time"
    )
    # The files have no ID column. Any surrogate key can distinguish duplicate readings once it is materialised.
    valid, (n_valid,) = stage_with_counts(
        filter_valid(readings).withColumn("_number", F.monotonically_increasing_id())
    )
    features = with_features_by_content(valid, ["timestamp", "_number"], n_valid)
    write_feature_folder(features, feature_folder)
    log.info("Features written to %s", feature_folder)


def load_feature_matrix(spark: SparkSession, feature_folder: str) -> LoadedMatrix:
    """Load the rows and columns the detector needs from a directory of feature CSVs in a single scan.

    Rows keep their ``reading_id``, falling back to ``copy_no``. A shuffle is needed only if both are missing.
    """
    loaded = read_feature_folder(spark, feature_folder)
    id_columns = [name for name in ("reading_id", "copy_no") if name in loaded.columns]
    id_column = (
        id_columns[0]
        if id_columns
        else F.monotonically_increasing_id().alias("_number")
    )
    projected = loaded.select(id_column, "sensor_id", "event_time", *FEATURES)
    staged, (n_loaded, n_usable) = stage_with_counts(projected, is_complete())
    if not id_columns:
        staged = stage(
            with_copy_number(staged, [*FEATURES[1:], "_number"], n_loaded).drop(
                "_number"
            )
        )
    matrix = LoadedMatrix(filter_complete(staged), n_loaded, n_usable)
    log.info(
        "Loaded %d rows from %s; %d have all features",
        matrix.n_loaded,
        feature_folder,
        matrix.n_usable,
    )
    return matrix


def feature_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the feature table. ``merged_on`` is the load date of the last merge that wrote the row, if any."""
    schema = (
        f"reading_id bigint, sensor_id string, event_time timestamp, temperature double, {DERIVED_SCHEMA}, "
        "load_date date, merged_on date, event_date date"
    )
    return ParquetTable(
        spark, path, schema, key=("reading_id",), partition_by=("event_date",)
    )


def build_feature_table(stored: DataFrame, path: str) -> None:
    """Fully rebuild the feature table and its index from the ``stored`` readings.

    The sort tasks write the output directly, unless one file per task and day would produce small files.
    """
    spark = stored.sparkSession
    table = feature_table(stored.sparkSession, path)
    valid = filter_valid(stored)
    n_valid = valid.count()
    features = with_event_date(with_features(with_event_time(valid), n_rows=n_valid))
    repartition = would_write_small_files(
        spark,
        n_valid,
        get_sort_partition_count(spark, n_valid) * _estimate_days(valid, n_valid),
    )
    table.replace(
        features.withColumn("merged_on", F.lit(None).cast("date")), repartition
    )
    update_sensor_day_index(sensor_day_index(spark, path), table.read())


@scratch_scope()
def merge_day_into_features(
    stored: DataFrame, load_date: datetime.date, path: str
) -> None:
    """Merge one load date's readings into the feature table, recomputing existing rows that depend on them.

    Only the partitions around the new readings are read, as identified by the sensor-day index.
    """
    table = feature_table(stored.sparkSession, path)
    index = sensor_day_index(stored.sparkSession, path)
    table.complete_stopped_merges()
    if table.exists() and not index.exists():
        update_sensor_day_index(index, table.read())
    columns = [
        "reading_id",
        "sensor_id",
        "event_time",
        "temperature",
        "load_date",
        "event_date",
    ]
    is_new = F.col("load_date") == load_date
    incoming = stage(
        with_event_date(with_event_time(filter_valid(stored.filter(is_new)))).select(
            columns
        )
    )
    update_sensor_day_index(index, incoming)
    affected_days = stage(find_affected_days(index.read(), is_new))
    existing = (
        table.read_partitions(table.partitions_of(affected_days))
        .filter(~is_new)
        .select(columns)
    )
    upserts = compute_incremental_features(
        join_null_safe(existing, affected_days, SENSOR_DAY_KEY, "semi"), incoming
    )
    table.merge(stage(upserts.withColumn("merged_on", F.lit(load_date))))


def _estimate_days(valid: DataFrame, n_valid: int) -> int:
    """Estimate the number of distinct event dates from a sample. This affects only file layout, never the data."""
    sample = valid.sample(
        _ROWS_SAMPLED_FOR_LAYOUT / max(n_valid, _ROWS_SAMPLED_FOR_LAYOUT), seed=0
    )
    return (
        with_event_date(with_event_time(sample)).select("event_date").distinct().count()
    )
