"""Test that Parquet table writes are idempotent and can recover from a crash at any step."""

import shutil
from pathlib import Path

import pytest

from emberline.sources.parquet_table import ParquetTable
from tests.support import make_df, stopped_at, collect_sorted_tuples

SCHEMA = "id int, value double, kind string"
INITIAL_ROWS = [
    (None, 0.0, "a"),
    (1, 1.0, "a"),
    (2, 2.0, "b"),
    (3, 3.0, "c"),
    (4, 4.0, None),
]
MERGED_ROWS = [
    (None, 9.0, "a"),
    (1, 1.0, "a"),
    (2, 9.0, None),
    (3, 3.0, "c"),
    (4, 4.0, None),
    (5, 9.0, "d"),
]


@pytest.fixture
def empty(spark, tmp_path):
    return ParquetTable(
        spark, str(tmp_path / "table"), SCHEMA, key=("id",), partition_by=("kind",)
    )


@pytest.fixture
def table(spark, empty):
    empty.replace(make_df(spark, INITIAL_ROWS, SCHEMA))
    return empty


def merge(table: ParquetTable) -> None:
    """Update the null key, insert a row, and move a partition's only row to the null partition."""
    upserts_df = make_df(
        table.spark, [row for row in MERGED_ROWS if row not in INITIAL_ROWS], SCHEMA
    )
    table.merge(
        upserts_df, deletes=make_df(table.spark, [(2, "b")], "id int, kind string")
    )


def test_empty_append_does_not_create_table(spark, empty):
    assert empty.append_new(make_df(spark, [], SCHEMA)) == 0
    assert not empty.exists()
    assert (empty.read().columns, empty.read().count()) == (["id", "value", "kind"], 0)


def test_only_new_keys_are_appended(spark, table):
    assert table.append_new(make_df(spark, MERGED_ROWS, SCHEMA)) == 1
    assert collect_sorted_tuples(table.read()) == [*INITIAL_ROWS, (5, 9.0, "d")]


def test_append_ignores_uncommitted_files_from_failed_write(spark, table):
    shutil.copytree(
        f"{table.path}/kind=c",
        f"{table.path}/_temporary/0/task_20250401_0001_m_000000/kind=d",
    )
    table.append(make_df(spark, [(5, 9.0, "d")], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [*INITIAL_ROWS, (5, 9.0, "d")]


def test_merge_is_idempotent_and_does_not_rewrite_other_partitions(table):
    original_files = set(Path(table.path, "kind=c").iterdir())
    for _ in range(2):
        merge(table)
        assert collect_sorted_tuples(table.read()) == MERGED_ROWS
    assert set(Path(table.path, "kind=c").iterdir()) == original_files
    assert not list(Path(table.path).glob("_merge*"))


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the swap", "after the swap"]
)
def test_interrupted_merge_is_recovered_exactly_once(spark, table, after):
    with stopped_at(ParquetTable, "replace_partitions", after=after):
        merge(table)
    table.complete_stopped_merges()
    assert collect_sorted_tuples(table.read()) == MERGED_ROWS
    table.merge(make_df(spark, [(5, 7.0, "d")], SCHEMA))
    table.complete_stopped_merges()
    assert collect_sorted_tuples(table.read()) == [*MERGED_ROWS[:-1], (5, 7.0, "d")]


def test_merge_recovery_preserves_later_append(spark, table):
    with stopped_at(ParquetTable, "replace_partitions"):
        merge(table)
    table.append_new(make_df(spark, [(6, 6.0, "a")], SCHEMA))
    table.complete_stopped_merges()
    assert collect_sorted_tuples(table.read()) == [*MERGED_ROWS, (6, 6.0, "a")]
