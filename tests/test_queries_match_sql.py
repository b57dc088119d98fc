"""Compare each query with its reference SQL, if it has any, on sample, edge-case and empty tables."""

from importlib import import_module

import pyarrow as pa
import pytest

from emberline.plans.catalog import all_queries
from emberline.session import spark_setting
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def assert_query_matches_sql(spark, name: str, archive: str) -> pa.Table:
    actual = QUERIES[name](spark, archive).drop("alert_timestamp").toArrow()
    assert_same_rows(actual, run_sql(REFERENCE_SQL[name], archive))
    return actual


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, name, small_archive):
    assert_query_matches_sql(spark, name, small_archive)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_skewed_keys_in_non_utc_session(
    spark, name, odd_archive, tiny_tasks
):
    with spark_setting(spark, "spark.sql.session.timeZone", "America/St_Johns"):
        assert assert_query_matches_sql(spark, name, odd_archive).num_rows > 0


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, name, empty_archive):
    assert_query_matches_sql(spark, name, empty_archive)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - REFERENCE_SQL.keys()))
def test_queries_without_reference_sql_handle_empty_tables(spark, name, empty_archive):
    expected = [(3, 0, None)] if name == "approx_contamination_threshold" else []
    assert QUERIES[name](spark, empty_archive).collect() == expected
