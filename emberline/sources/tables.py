"""Schemas and readers for the Parquet tables of a telemetry archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "sensor_readings": "reading_id bigint, sensor_id string, temperature double, timestamp_text string, load_date date",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "topic_messages": "msg_partition int, msg_offset bigint, received_at timestamp, payload binary",
    "landed_files": "file_path string, modified_at timestamp, file_text string",
    "upload_batches": "batch_id bigint, folder string, uploaded_at timestamp",
    "device_records": (
        "batch_id bigint, record_id bigint, sensor_id string, temperature_celsius double, humidity_percent double, "
        "pressure_hpa double, measured_at timestamp, location_name string, device_status string"
    ),
    "fault_reports": (
        "fault_id bigint, sensor_id string, started_at timestamp, ended_at timestamp, fault_kind string, note string"
    ),
    "model_params": (
        "model_id bigint, trained_at timestamp, model_type string, n_estimators int, contamination double, "
        "random_state int, features array<string>, scaler_mean array<double>, scaler_scale array<double>, "
        "sample_size int, score_offset double"
    ),
    "model_trees": (
        "tree_id bigint, model_id bigint, split_feature array<int>, split_value array<double>, "
        "left_child array<int>, right_child array<int>, node_size array<int>"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an archive table in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the archive in ``data_dir``."""
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet files at ``path`` using the schema of the archive table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def is_archive_table(path: str) -> bool:
    """Return whether ``path`` refers to an archive table rather than a directory of raw files."""
    return path.rstrip("/").endswith(".parquet")


def parquet_stream_reader(spark: SparkSession, table_name: str) -> DataStreamReader:
    """Return a stream reader for the table's schema. Lifts the one-week ``maxFileAge`` so old files aren't skipped."""
    return spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "365000d")


def as_stream_path(path: str) -> str:
    """Return a glob matching only ``path``, since file stream sources accept a single file only as a glob."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def repartition_for_parsing(
    df: DataFrame, batch_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` if its scan has too few splits for parsing to use every core.

    A stream's split count is not known in advance, so pass a batch scan of the same files as ``batch_df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scan = df if batch_df is None else batch_df
    return (
        df
        if scan.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )
