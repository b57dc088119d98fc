"""Reports on stored files and their contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.landed_records import batch_time


def with_file_metadata(listing: DataFrame) -> DataFrame:
    """Add each file's ``folder`` and ``file_name``, and the ``batch_time`` if its name contains one."""
    file_name = F.substring_index("file_path", "/", -1)
    folder = F.left("file_path", F.length("file_path") - F.length(file_name) - 1)
    return listing.select(
        "file_path",
        folder.alias("folder"),
        file_name.alias("file_name"),
        "size_bytes",
        "modified_at",
        batch_time(file_name).alias("batch_time"),
    )


def compute_folder_totals(listing: DataFrame) -> DataFrame:
    """Compute each folder's recursive file count, total bytes and last modification time.

    The root folder (the empty string) is always included. Files are pre-aggregated by folder, so only
    those totals are rolled up to ancestor folders.
    """
    direct_totals = (
        with_file_metadata(listing)
        .groupBy("folder")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    empty_root = listing.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.lit(0), F.lit(0), F.lit(None)
    )
    path_parts = F.split("folder", "/")
    depths = F.sequence(
        F.lit(0), F.when(F.col("folder") == "", 0).otherwise(F.size(path_parts))
    )
    exploded = direct_totals.union(empty_root).withColumn("depth", F.explode(depths))
    return exploded.groupBy(
        F.array_join(F.slice(path_parts, 1, "depth"), "/").alias("folder"), "depth"
    ).agg(
        F.sum("n_files").alias("n_files"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"),
    )


def summarize_records_by_day(records: DataFrame) -> DataFrame:
    """Compute record, source file, sensor and reading counts and the mean temperature per ``event_date``."""
    # Pre-aggregate the records, since two distinct counts in one aggregation would triple its input.
    partial_aggs = records.groupBy("event_date", "file_path", "sensor_id").agg(
        F.count("*").alias("n_records"),
        F.count("temperature").alias("n_readings"),
        F.sum("temperature").alias("total"),
    )
    return partial_aggs.groupBy("event_date").agg(
        F.sum("n_records").alias("n_records"),
        F.count_distinct("file_path").alias("n_source_files"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.sum("n_readings").alias("n_readings"),
        F.try_divide(F.sum("total"), F.sum("n_readings")).alias("avg_temp"),
    )
