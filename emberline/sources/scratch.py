"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and allows column pruning in later passes.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberline.sources.filesystem import OwnedFolder

_DICTIONARY = "parquet.enable.dictionary"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when the enclosing :func:`scratch_scope` or application exits."""
    scratch_dir = OwnedFolder(
        spark, f"{_shared_root(spark).rstrip('/')}/emberline-{uuid.uuid4().hex}"
    )
    if scope := _SCOPE.get():
        scope.callback(scratch_dir.remove)
    else:
        scratch_dir.remove_at_exit()
    return f"{scratch_dir.path}/{label}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block, invalidating DataFrames that read them."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch table and read it back in the same session, or in ``reader`` if given."""
    spark = reader or rows.sparkSession
    path = scratch_path(spark, "stage")
    # Dictionary-encode only strings. For measurements and timestamps, dictionaries slow the write and usually overflow.
    string_options = {
        f"{_DICTIONARY}#{name}": True
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    rows.write.options(**{_DICTIONARY: False}, **string_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Like :func:`stage`, but also return the total and per-condition row counts, observed during the write."""
    observation = Observation()
    metrics = (
        F.count_if(condition).alias(f"n_{index}")
        for index, condition in enumerate([F.lit(True), *conditions])
    )
    return stage(rows.observe(observation, *metrics)), list(observation.get.values())


def stage_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Like :func:`stage`, but partition by a date or numeric column to enable partition pruning."""
    path = scratch_path(rows.sparkSession, "stage")
    rows.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, required on a cluster. Local mode falls back to the warehouse directory."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return spark.conf.get("spark.sql.warehouse.dir")
