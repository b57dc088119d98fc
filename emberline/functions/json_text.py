"""JSON parsing that rejects malformed syntax but tolerates field type mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.reuse import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_json_object(
    rows: DataFrame, name: str, text: Column, fields: str
) -> DataFrame:
    """Parse ``text`` into column ``name`` as a struct of ``fields``; null unless it is exactly one JSON object."""
    return _with_parsed_json(
        rows, name, text, f"struct<{fields}>", "struct<unused: string>"
    )


def with_json_array(rows: DataFrame, name: str, text: Column, fields: str) -> DataFrame:
    """Parse ``text`` into column ``name`` as structs of ``fields``; null unless it is exactly one array of objects."""
    parsed_df = _with_parsed_json(
        rows, name, text, f"array<struct<{fields}>>", "array<struct<unused: string>>"
    )
    return parsed_df.withColumn(
        name, F.when(F.forall(name, lambda element: element.isNotNull()), F.col(name))
    )


def to_json_object(*fields: Column | str) -> Column:
    """Serialise the fields as a JSON object, keeping null fields and leaving non-ASCII text unescaped."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _with_parsed_json(
    rows: DataFrame, name: str, text: Column, schema: str, fallback_schema: str
) -> DataFrame:
    """Parse ``text`` with ``schema``, working around two limitations of ``from_json``.

    It ignores content after the first value, so the text is wrapped in an object whose final sentinel field is
    only reached if there is no trailing content. It also reports type mismatches as syntax errors, so only
    records flagged as corrupt are reparsed with ``fallback_schema``, which cannot cause a field type mismatch.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"document":'),
        text,
        F.lit(',"seal":'),
        sentinel.cast("string"),
        F.lit("}"),
    )

    def parse_as(document_type: str) -> Column:
        return F.from_json(
            wrapped_json,
            f"document {document_type}, seal bigint, fault string",
            _STRICT_JSON_OPTIONS,
        )

    parsed = F.col(name)
    is_valid = (
        F.is_valid_utf8(text)
        & (parsed.seal == sentinel)
        & (parsed.fault.isNull() | parse_as(fallback_schema).fault.isNull())
    )
    return rows.withColumn(name, evaluate_once(parse_as(schema))).withColumn(
        name, F.when(is_valid, parsed.document)
    )
