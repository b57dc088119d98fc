"""Helpers for Spark session setup, task sizing and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.emberline.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Recording the call site of every column expression costs about a millisecond each, on every micro-batch.
STARTUP_DEFAULTS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

# Applied only when not already set by spark-submit or the cluster defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "emberline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The library itself works with any session, in any time zone."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_DEFAULTS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def spark_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that should use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def task_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    Waits for all actions to finish before returning or raising. They inherit the caller's scratch scope and
    job group, so stopping a stream or cancelling a job also cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
