"""Deduplicate redelivered messages against a table instead of streaming state, so there is no lateness limit.

A redelivery has the same arrival time as the original. Each batch is therefore checked only against
stored messages in its own arrival time range, regardless of table size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import utc_date
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.topic import MESSAGE_ID
from emberline.streaming.runner import MicroBatch


def message_table(spark: SparkSession, path: str, columns: str) -> ParquetTable:
    """Return a table keyed by message ID and partitioned by arrival date. ``columns`` must include ``received_at``."""
    schema = f"msg_partition int, msg_offset bigint, {columns}, received_date date"
    return ParquetTable(
        spark, path, schema, key=MESSAGE_ID, partition_by=("received_date",)
    )


def append_unseen(table: ParquetTable, messages: DataFrame) -> None:
    """Idempotently append the ``messages`` not yet in the table. The input must already be deduplicated."""
    incoming = _with_received_date(messages)
    table.append(
        table.unseen(incoming, among=_read_overlapping_rows(table, incoming))
        if table.exists()
        else incoming
    )


def drop_redeliveries(batch: MicroBatch, condition: Column | None = None) -> DataFrame:
    """Drop messages that an earlier batch passed to :func:`record_deliveries`. The batch's rows must be distinct."""
    ledger = _ledger_table(batch)
    messages = batch.rows if condition is None else batch.rows.filter(condition)
    if not ledger.exists():
        return messages
    already_delivered = _read_overlapping_rows(
        ledger, _with_received_date(messages)
    ).filter(F.col("batch") < batch.number)
    return messages.join(already_delivered, list(MESSAGE_ID), "anti")


def record_deliveries(batch: MicroBatch) -> None:
    """Append the batch's message IDs to the ledger in the stream's checkpoint directory."""
    _ledger_table(batch).append(
        _with_received_date(batch.rows).withColumn("batch", F.lit(batch.number))
    )


def _ledger_table(batch: MicroBatch) -> ParquetTable:
    return message_table(
        batch.rows.sparkSession,
        f"{batch.progress}/delivered",
        "received_at timestamp, batch bigint",
    )


def _with_received_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("received_date", utc_date(F.col("received_at")))


def _read_overlapping_rows(table: ParquetTable, incoming: DataFrame) -> DataFrame:
    """Read the stored rows in the arrival time range of ``incoming``.

    Other date partitions are never listed, and row groups outside the range are skipped.
    """
    bounds = incoming.agg(
        F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))
    ).first()
    min_time, max_time = (F.timestamp_micros(F.lit(micros)) for micros in bounds)
    return table.read_partitions(table.partitions_of(incoming)).filter(
        F.col("received_at").between(min_time, max_time)
    )
