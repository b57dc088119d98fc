"""Corpus table access and the document column expressions shared by all operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.sources.tables import table_path

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table of the corpus in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the document text, or an empty string if it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a key that is stable across passes and sorts by id, nulls last. Rows with equal id and text share a key."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("content"),
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's own columns."""
    return F.struct("*").alias("row")


def row_struct_without_text() -> Column:
    """Like :func:`row_struct`, but without the ``text`` field."""
    return F.struct("*").dropFields("text").alias("row")


def schema_with_row(rows: DataFrame, result_types: Mapping[str, str]) -> StructType:
    """Build the output schema for a task that passes ``row`` through and appends the ``result_types`` columns."""
    return rows.select(
        "row",
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in result_types.items())
    ).schema


def flatten_row_struct(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand :func:`row_struct` back into columns. ``results`` replace columns of the same name or are appended."""
    fields = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            fields | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return each ``key`` with one deterministically chosen ``row``."""
    # Materialized keys have nullable fields. Match that nullability, or a join with them shuffles the rows again.
    nullable_key = key.cast(docs.select(key).schema[0].dataType.toNullable())
    keyed = docs.select(
        nullable_key.alias("key"),
        row_struct(),
        row_struct_without_text().cast("string").alias("others"),
    )
    return keyed.groupBy("key").agg(F.min_by("row", "others").alias("row"))
