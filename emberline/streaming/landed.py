"""Incrementally update the historical summary as JSON files land, counting each file once.

Spark's file source skips empty files and names that start with ``_`` or ``.``, and never rereads a path.
Each batch therefore lists the directory tree and compares it with a ledger of ingested files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.jobs.landing import report_unreadable
from emberline.operators.features import SENSOR_KEY
from emberline.operators.readings import STATISTICS_SCHEMA
from emberline.sources.file_store import list_files, stream_packed_files, with_file_text
from emberline.sources.landed_records import parse_files, record_temperature
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.tables import is_archive_table
from emberline.streaming.runner import MicroBatch, run_polling, run_stream
from emberline.streaming.totals import (
    SENSOR_BUCKETS,
    add_to_totals,
    temperature_total_aggs,
    totals_table,
)

_LEDGER_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp, counted boolean, batch bigint"


def file_summary_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of per-sensor temperature statistics and contributing file counts."""
    return totals_table(spark, path, f"n_files bigint, {STATISTICS_SCHEMA}")


def stream_store_summary(
    spark: SparkSession,
    store_path: str,
    path: str,
    report_path: str,
    progress: str,
    trigger_seconds: float | None = None,
    n_buckets: int = SENSOR_BUCKETS,
) -> None:
    """Aggregate the store's new files into the table at ``path``, listing unreadable ones at ``report_path``.

    A file is counted the first time it is readable. Until then, it is retried whenever it changes.
    """
    ledger = ParquetTable(spark, f"{progress}/files", _LEDGER_SCHEMA)

    def parse_records(files: DataFrame) -> DataFrame:
        return parse_files(
            files, "sensor_id string, temperature double, temperature_celsius double"
        )

    def read_new_files() -> DataFrame:
        seen = ledger.read()
        unprocessed = list_files(spark, store_path).join(
            seen.filter("counted"), "file_path", "anti"
        )
        return parse_records(
            with_file_text(
                unprocessed.join(
                    seen.filter(~F.col("counted")), unprocessed.columns, "anti"
                ),
                store_path,
            )
        )

    def process_batch(batch: MicroBatch) -> None:
        already_processed = ledger.read().filter(
            F.col("counted") & (F.col("batch") < batch.number)
        )
        files = batch.rows.join(already_processed, "file_path", "anti")
        add_to_totals(
            batch,
            file_summary_table(spark, path),
            _aggregate_by_sensor(files),
            {"n_files": F.sum},
            {},
            n_buckets,
        )
        ledger.append(
            files.withColumns(
                {"counted": F.isnotnull("records"), "batch": F.lit(batch.number)}
            )
        )
        file_status = (
            ledger.read().groupBy("file_path").agg(F.max("counted").alias("counted"))
        )
        report_unreadable(file_status.filter(~F.col("counted")), report_path)

    if is_archive_table(store_path):
        run_stream(
            [stream_packed_files(spark, store_path)],
            progress,
            process_batch,
            trigger_seconds,
            prepare=parse_records,
        )
    else:
        run_polling(spark, read_new_files, progress, process_batch, trigger_seconds)


def _aggregate_by_sensor(files: DataFrame) -> DataFrame:
    record = F.col("record")
    records = files.select("file_path", F.explode("records").alias("record"))
    readings = records.select(
        "file_path", "record.sensor_id", record_temperature(record).alias("temperature")
    )
    by_sensor = readings.filter(F.isnotnull("temperature")).groupBy(*SENSOR_KEY)
    return by_sensor.agg(
        F.count_distinct("file_path").alias("n_files"), *temperature_total_aggs()
    )
