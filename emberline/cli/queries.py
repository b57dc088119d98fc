"""CLI commands for the built-in queries."""

import inspect

from pyspark.sql import SparkSession

from emberline.cli.batch import PREVIEW_ROWS
from emberline.plans.catalog import all_queries


def list_queries() -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:32} {inspect.getdoc(query_fn).splitlines()[0]}")


def query(
    spark: SparkSession,
    name: str,
    archive: str,
    output: str | None = None,
    rows: int = PREVIEW_ROWS,
) -> None:
    """Run a built-in query, and either show its schema and first rows or write the result to a new table."""
    if name not in all_queries():
        raise SystemExit(f"There is no query {name!r}; see list-queries.")
    result_df = all_queries()[name](spark, archive)
    if output is None:
        result_df.printSchema()
        result_df.show(rows, truncate=False)
    else:
        result_df.write.parquet(output)


COMMANDS = (list_queries, query)
