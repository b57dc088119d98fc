"""Retrying a task that fails midway does not drop or duplicate rows."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from emberline.operators.series import Series
from emberline.session import TASK_ROWS_SETTING, spark_setting
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import stage
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(60_000).withColumns(
        {"key": F.lit("busy"), "previous": F.nullif(F.col("id") - 1, F.lit(-1))}
    )


@pytest.fixture
def unreliable(spark, rows):
    """Recompute ``rows`` with tasks that fail on their first attempt, after yielding their output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    with spark_setting(spark, TASK_ROWS_SETTING, 1000):
        lagged_df = Series(rows.drop("previous"), ["key"], ["id"]).look_back(
            1, {"previous": F.lag("id")}
        )
    return lagged_df.mapInArrow(fail_first_attempt, lagged_df.schema)


def test_stage_writes_rows_exactly_once_on_task_retry(rows, unreliable):
    assert_same_rows(stage(unreliable), rows)


def test_append_writes_rows_exactly_once_on_task_retry(
    spark, rows, unreliable, tmp_path
):
    table = ParquetTable(
        spark,
        str(tmp_path / "table"),
        rows.schema.toDDL(),
        key=("id",),
        partition_by=("key",),
    )
    assert table.append_new(unreliable) == rows.count()
    assert_same_rows(table.read(), rows)
