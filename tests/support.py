"""Helpers for building inputs and comparing results."""

import datetime
import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from emberline.session import spark_setting
from emberline.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(element) for name, element in _ARROW_TYPES.items()
}

START_TIME = datetime.datetime(2025, 4, 1)


def at(**offset) -> datetime.datetime:
    """Return the UTC timestamp at the given offset from ``START_TIME``."""
    return START_TIME + datetime.timedelta(**offset)


def make_arrow_table(rows, schema: str) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def evaluate_column_function(spark, function, values, data_type: str) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result for _, result in sorted(df.select("place", function(df.value)).collect())
    ]


def make_stored_readings_df(spark, readings) -> DataFrame:
    """Stored readings from ``(sensor_id, temperature, minute, load day)``, numbered from 1."""
    rows = [
        (
            reading_id,
            sensor_id,
            temperature,
            at(minutes=minute).isoformat(),
            at(days=day).date(),
        )
        for reading_id, (sensor_id, temperature, minute, day) in enumerate(
            readings, start=1
        )
    ]
    return make_df(spark, rows, SCHEMAS["sensor_readings"])


def write_table(data_dir, name: str, rows) -> None:
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[name]), table_path(str(data_dir), name)
    )


def read_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(table_path(str(data_dir), name)).to_pylist()


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at(owner, name: str, call: int = 1, after: bool = False):
    """Inject a crash just before or after the given call to a function or method, and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(owner, name, inject_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        with spark_setting(writer._spark, "spark.sql.maxMetadataStringLength", 10_000):
            plans.append(get_executed_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    rows = pa.table(columns, table.column_names).to_pylist()
    return sorted(rows, key=lambda row: [sort_key(row[name]) for name in sort_columns])


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
