"""Staging tables for multi-pass operators, stored in the shared checkpoint directory to survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.session import get_shuffle_parallelism, spark_setting
from emberline.sources.scratch import scratch_path, scratch_scope

_PARTITIONS_PER_FILE = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(
    rows: DataFrame,
    bulky: bool = False,
    compression: str = "snappy",
    path: str | None = None,
) -> DataFrame:
    """Materialise ``rows`` as a scratch Parquet table and read it back. Upstream shuffle files are cleaned up.

    Partitions are sized for the full corpus, so a table of ids and counts would produce many small files.
    They are coalesced before writing unless ``bulky`` marks the data as large or expensive to compute.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "table")
    n_files = max(
        get_shuffle_parallelism(spark) // _PARTITIONS_PER_FILE,
        spark.sparkContext.defaultParallelism,
    )
    output = rows if bulky else rows.coalesce(n_files)
    with spark_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        output.write.option("parquet.enable.dictionary", False).parquet(
            path, compression=compression
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that saves the result table. All other tables saved in the block are deleted on exit."""
    result_path = scratch_path(spark, "result")
    with scratch_scope():
        yield partial(save, path=result_path)
