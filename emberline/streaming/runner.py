"""Run streaming queries with exactly-once semantics for each micro-batch."""

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession

from emberline.sources.filesystem import Location, JsonState
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import scratch_scope, stage


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch materialized for repeated reads. It may be replayed after a restart."""

    rows: DataFrame
    number: int
    progress: str

    def carried_in(self, name: str, schema: str) -> DataFrame:
        """Read the state that the previous batch saved under ``name``."""
        return self._slot(name, schema, self.number - 1).read()

    def carry_out(self, name: str, schema: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as state for the next batch and return the saved rows.

        Writes alternate between two directories, so a replayed batch still reads its original input state.
        """
        state_table = self._slot(name, schema, self.number)
        state_table.replace(df)
        return state_table.read()

    def note(self, name: str) -> JsonState:
        return JsonState(self.rows.sparkSession, f"{self.progress}/{name}")

    def _slot(self, name: str, schema: str, batch_id: int) -> ParquetTable:
        return ParquetTable(
            self.rows.sparkSession, f"{self.progress}/{name}/{batch_id % 2}", schema
        )


def run_stream(
    streams: Iterable[DataFrame],
    progress_dir: str,
    handler: Callable[[MicroBatch], None],
    trigger_seconds: float | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call ``handler`` on each micro-batch, resuming from ``progress_dir``. Each stream is drained before the next.

    ``prepare`` runs first, for transformations that are stateless within a batch but would be stateful on a stream.
    """

    @scratch_scope()
    def process_batch(spark: SparkSession, batch_df: DataFrame, batch_id: int) -> None:
        # Read the batch back in the caller's session, because the stream's session may have AQE disabled.
        staged_df = stage(prepare(batch_df), reader=spark)
        if batch_id > 0 or not staged_df.isEmpty():
            handler(MicroBatch(staged_df, batch_id, progress_dir))

    for stream, next_stream in pairwise(chain(streams, [None])):
        is_bounded = trigger_seconds is None or next_stream is not None
        trigger = (
            {"availableNow": True}
            if is_bounded
            else {"processingTime": f"{trigger_seconds} seconds"}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", f"{progress_dir}/checkpoint"
        )
        query = (
            writer.foreachBatch(partial(process_batch, stream.sparkSession))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def count_completed_batches(spark: SparkSession, progress_dir: str) -> int:
    """Return the number of micro-batches that :func:`run_stream` has committed."""
    commits = Location(spark, f"{progress_dir}/checkpoint/commits").child_names()
    return max((int(name) + 1 for name in commits if name.isdigit()), default=0)


def run_polling(
    spark: SparkSession,
    poll: Callable[[], DataFrame],
    progress_dir: str,
    handler: Callable[[MicroBatch], None],
    trigger_seconds: float | None = None,
) -> None:
    """Like :func:`run_stream`, for a source that must be polled for new data. Each result is saved as a batch."""
    checkpoint = JsonState(spark, f"{progress_dir}/place")
    batch_path = f"{progress_dir}/taken"
    while True:
        batch_id, is_replay = checkpoint.read([0, False])
        with scratch_scope():
            if not is_replay:
                poll().write.mode("overwrite").parquet(batch_path)
                checkpoint.write([batch_id, True])
            if not (batch_df := spark.read.parquet(batch_path)).isEmpty():
                handler(MicroBatch(batch_df, batch_id, progress_dir))
        checkpoint.write([batch_id + 1, False])
        if not is_replay:
            if trigger_seconds is None:
                return
            time.sleep(trigger_seconds)
