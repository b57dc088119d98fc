"""Watermark-based ordering of topic messages, with late-data handling.

Messages are buffered in a table until the watermark, set by the slowest partition, passes them. They are then
emitted in consecutive time ranges called *spans*. A message that arrives after its span closes goes to a reject table.

When a run ends, pending messages are emitted provisionally but stay buffered, since a resumed stream may
deliver earlier ones. Their output stays in place, and is corrected by key only if that happens.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.grading import ON_TIME_SECONDS
from emberline.functions.times import DAY, SECOND, utc_date
from emberline.session import run_concurrently
from emberline.sources.parquet_table import ParquetTable, empty_dataframe
from emberline.sources.scratch import scratch_scope, stage_with_counts
from emberline.sources.topic import MESSAGE_ID, TopicSource, decode
from emberline.streaming.ledger import (
    append_unseen,
    drop_redeliveries,
    message_table,
    record_deliveries,
)
from emberline.streaming.messages import rejection_reason
from emberline.streaming.runner import MicroBatch, count_completed_batches, run_stream

OUT_OF_ORDER = "out_of_order"

_EPOCH = datetime.date(1970, 1, 1)
_MIN_TIME_MICROS = (datetime.date.min - _EPOCH).days * DAY
_PENDING_STATE = (
    "pending",
    "msg_partition int, msg_offset bigint, received_at timestamp, sensor_id string, event_time timestamp, "
    "temperature double",
)


class OrderingConfig(NamedTuple):
    """Ordering and validation settings for a stream. All durations are in microseconds."""

    time: str = "event_time"
    lag: int = ON_TIME_SECONDS * SECOND
    """Maximum delay between a valid message's ``time`` and its arrival."""

    step: int = 1
    """Span boundaries are aligned to multiples of this interval."""

    reason: Callable[[], Column] = rejection_reason
    """Builds the rejection reason column, which is null for valid messages."""


@dataclass(frozen=True)
class Span:
    """The emitted ``rows`` with ``time`` at or after ``start``. Rows before the ``settled`` watermark are final."""

    batch: MicroBatch
    rows: DataFrame
    time: str
    start: int
    settled: int
    written_before: bool

    def is_final(self) -> Column:
        return F.unix_micros(self.time) < self.settled

    def write(
        self,
        table: ParquetTable,
        rows: DataFrame,
        time: str = "event_time",
        open_ended: bool = False,
    ) -> None:
        """Replace the table's contents from the span's start onward with ``rows``.

        With ``open_ended``, rows with a null ``time`` are replaced too. The table's last partition column must be
        the date of ``time``. Existing rows keep their ``alert_timestamp``, and a partition is rewritten only if
        one of its rows has changed.
        """
        rows = rows.withColumn(table.partition_by[-1], utc_date(F.col(time))).select(
            table.columns
        )
        if not ((self.written_before or open_ended) and table.exists()):
            table.append(rows)
            return
        table.complete_stopped_merges()
        # The null-date partition sorts after all others, so it is always included.
        start_date = (_EPOCH + datetime.timedelta(self.start // DAY)).isoformat()
        recent = table.read_partitions(
            name for name in table.partitions() if name.rpartition("=")[2] >= start_date
        )
        _reconcile(
            table,
            recent.filter(
                F.isnull(time) | (F.col(time) >= F.timestamp_micros(F.lit(self.start)))
            ),
            rows,
        )


@dataclass(frozen=True)
class _WatermarkState:
    """The latest arrival time per partition, and the watermark before which all messages have been emitted."""

    arrivals: dict[str, int] = field(default_factory=dict)
    settled: int = _MIN_TIME_MICROS

    def advanced(
        self, batch_arrivals: dict[str, int], source: TopicSource, order: OrderingConfig
    ) -> Self:
        arrivals = self.arrivals | {
            partition: max(ts, self.arrivals.get(partition, ts))
            for partition, ts in batch_arrivals.items()
        }
        idle_floor = (
            max(arrivals.values(), default=_MIN_TIME_MICROS)
            - source.max_idle_seconds * SECOND
        )
        partition_times = [
            ts if partition in batch_arrivals else max(ts, idle_floor)
            for partition, ts in arrivals.items()
        ]
        partition_times += [
            arrivals.get(str(partition), _MIN_TIME_MICROS)
            for partition in source.partitions
        ]
        watermark = (
            min(partition_times, default=_MIN_TIME_MICROS)
            - source.max_disorder_seconds * SECOND
            - order.lag
        )
        return _WatermarkState(
            arrivals, max(self.settled, watermark - watermark % order.step)
        )


def reject_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of rejected messages, with their raw payload and rejection ``reason``."""
    return message_table(
        spark, path, "received_at timestamp, payload binary, reason string"
    )


def run_in_order(
    spark: SparkSession,
    source: TopicSource,
    progress: str,
    write_span: Callable[[Span], None],
    trigger_seconds: float | None = None,
    rejects: str | None = None,
    *,
    carry: Callable[[Span], None] = lambda span: None,
    order: OrderingConfig = OrderingConfig(),
    keep_unusable: bool = False,
) -> None:
    """Pass each span to ``write_span``, which writes its output, and to ``carry``, which saves state for the next.

    Messages behind the watermark go to the table at ``rejects``, by default ``rejects`` in the checkpoint directory.
    With ``keep_unusable``, messages that fail validation are written there too.
    """
    rejects_table = reject_table(spark, rejects or f"{progress}/rejects")
    time_micros = F.unix_micros(order.time)
    is_valid = F.isnull("reason")

    def prepare_messages(messages: DataFrame) -> DataFrame:
        return (
            decode(messages.distinct())
            .withColumn("reason", order.reason())
            .drop("timestamp_text", "unit")
        )

    def process_batch(batch: MicroBatch) -> None:
        prev_watermark = _read_previous_watermark(batch)
        is_out_of_order = is_valid & (time_micros < prev_watermark.settled)
        aggs = (
            F.max(F.unix_micros("received_at")),
            F.count_if(is_out_of_order),
            F.count_if(~is_valid),
        )
        by_partition = batch.rows.groupBy("msg_partition").agg(*aggs)
        partition_stats = by_partition.toDF(
            "name", "at", "behind", "unusable"
        ).collect()
        watermark = prev_watermark.advanced(
            {str(stats.name): stats.at for stats in partition_stats}, source, order
        )

        rejected_dfs = []
        if keep_unusable and any(stats.unusable for stats in partition_stats):
            rejected_dfs.append(batch.rows.filter(~is_valid))
        if any(stats.behind for stats in partition_stats):
            rejected_dfs.append(
                drop_redeliveries(batch, is_out_of_order).withColumn(
                    "reason", F.lit(OUT_OF_ORDER)
                )
            )

        buffered = batch.carried_in(*_PENDING_STATE).filter(
            time_micros >= prev_watermark.settled
        )
        incoming = batch.rows.filter(is_valid & ~is_out_of_order).join(
            buffered, list(MESSAGE_ID), "anti"
        )
        pending = batch.carry_out(
            *_PENDING_STATE, buffered.union(incoming.select(buffered.columns))
        )
        span = _open_span(
            batch,
            pending,
            order,
            prev_watermark.settled,
            watermark.settled,
            watermark.settled,
        )
        run_concurrently(
            spark,
            partial(write_span, span),
            partial(carry, span),
            partial(record_deliveries, batch),
            *(
                [
                    partial(
                        append_unseen,
                        rejects_table,
                        reduce(DataFrame.unionByName, rejected_dfs),
                    )
                ]
                if rejected_dfs
                else []
            ),
        )
        batch.note(f"clock/{batch.number % 2}").write(vars(watermark))

    run_stream(
        source.streams(spark),
        progress,
        process_batch,
        trigger_seconds,
        prepare_messages,
    )

    flush_batch = MicroBatch(
        empty_dataframe(spark, _PENDING_STATE[1]),
        count_completed_batches(spark, progress),
        progress,
    )
    if (last_watermark := _read_previous_watermark(flush_batch)).arrivals:
        end = max(last_watermark.arrivals.values()) + order.lag + 1
        with scratch_scope():
            write_span(
                _open_span(
                    flush_batch,
                    flush_batch.carried_in(*_PENDING_STATE),
                    order,
                    last_watermark.settled,
                    last_watermark.settled,
                    end,
                )
            )


def _read_previous_watermark(batch: MicroBatch) -> _WatermarkState:
    return _WatermarkState(**batch.note(f"clock/{(batch.number - 1) % 2}").read({}))


def _open_span(
    batch: MicroBatch,
    pending: DataFrame,
    order: OrderingConfig,
    start: int,
    watermark: int,
    stop: int,
) -> Span:
    """Build a span that extends at least to the output high-water mark, which is persisted before each write."""
    high_water_mark = batch.note("written_until")
    written_until = high_water_mark.read(_MIN_TIME_MICROS)
    high_water_mark.write(stop := max(stop, written_until))
    rows = pending.filter(F.unix_micros(order.time).between(start, stop - 1))
    return Span(
        batch, rows, order.time, start, watermark, written_before=written_until > start
    )


def _reconcile(table: ParquetTable, existing: DataFrame, desired: DataFrame) -> None:
    """Replace the table's ``existing`` rows with ``desired``, appending if there are only inserts, else merging."""
    keyed_dfs = (
        df.select(*table.key, F.struct("*").alias(name))
        for name, df in (("new", desired), ("old", existing))
    )
    by_key = DataFrame.unionByName(*keyed_dfs, allowMissingColumns=True).groupBy(
        *table.key
    )
    paired = by_key.agg(
        *(F.any_value(name, True).alias(name) for name in ("new", "old"))
    )
    new, old = F.col("new"), F.col("old")
    if "alert_timestamp" in table.columns:
        new = new.withField(
            "alert_timestamp",
            F.coalesce(old["alert_timestamp"], new["alert_timestamp"]),
        )
    diff = paired.select(new.alias("new"), old).filter(~F.col("new").eqNullSafe(old))
    changes, (n_changes, n_outdated) = stage_with_counts(diff, old.isNotNull())
    upserts, outdated = (
        changes.dropna(subset=name).select(f"{name}.*") for name in ("new", "old")
    )
    if n_outdated:
        table.merge(upserts, deletes=outdated)
    elif n_changes:
        table.append(upserts)
