"""Read sensor CSV exports, and read and write the feature table as CSV."""

import csv
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emberline.functions.numbers import parse_decimal_text
from emberline.functions.reuse import evaluate_once
from emberline.functions.times import MICROSECOND_FORMAT, parse_time_text
from emberline.operators.joins import GROUP_SIZE, join_group_values
from emberline.sources.scratch import stage
from emberline.sources.tables import (
    is_archive_table,
    read_with_table_schema,
    repartition_for_parsing,
)

SENSOR_HEADER = "sensor_id,temperature,timestamp"
MAX_LAYOUTS = 100

FEATURE_FOLDER_SCHEMA = (
    "reading_id bigint, sensor_id string, temperature double, timestamp string, event_time timestamp, "
    "prev_temp double, temp_change double, moving_avg_temp double, max_recent_temp double, min_recent_temp double, "
    "copy_no bigint"
)

# Cells may contain line breaks, which makes files unsplittable. Limit their size so one task can read each.
_ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_MAX_CELLS = 4_096


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed sensor readings from CSV files or an archive table of raw CSV lines.

    Each file has its own header, which may list the three sensor columns in any order, include extra columns and
    follow blank or other lines. Raises ``ValueError`` if a non-blank file has no such header or conflicting headers.
    """
    if is_archive_table(path):
        return parse_sensor_lines(
            repartition_for_parsing(read_with_table_schema(spark, path, "csv_lines"))
        )
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    lines = raw_df.select(
        F.col("_metadata.file_path").alias("_file"), F.col("value").alias("line_text")
    )
    files = stage(_headers_by_file(lines))
    layouts = (
        files.groupBy("_header")
        .agg(F.min("_file").alias("example"))
        .orderBy("_header")
        .take(MAX_LAYOUTS + 1)
    )
    headers = [layout["_header"] for layout in layouts]
    if None in headers:
        raise ValueError(
            f"{layouts[0].example} needs exactly one header that names the columns {SENSOR_HEADER}."
        )
    if len(headers) > MAX_LAYOUTS:
        raise ValueError(
            f"The files in {path} have more than {MAX_LAYOUTS} different headers."
        )
    if len(headers) <= 1:
        return parse_sensor_lines(
            repartition_for_parsing(lines.select("line_text")),
            headers or [SENSOR_HEADER],
        )
    with_header = join_group_values(
        repartition_for_parsing(lines), files, ["_file"]
    ).select("line_text", "_header")
    return parse_sensor_lines(with_header, headers, F.col("_header")).drop("_header")


def parse_sensor_lines(
    lines: DataFrame,
    headers: Sequence[str] = (SENSOR_HEADER,),
    header_col: Column | None = None,
) -> DataFrame:
    """Parse each non-blank, non-header ``line_text`` into a reading, keeping ``timestamp`` as the raw string.

    With multiple ``headers``, ``header_col`` selects the one for each line. Cells are read as strings and
    converted afterwards, so an invalid value only nulls its own field. ``well_formed`` is true when the line
    has the same number of cells as its header.
    """
    line = F.col("line_text")
    line_header = F.lit(headers[0]) if header_col is None else header_col
    cells = F.coalesce(
        *(
            F.when(line_header == header, _parse_sensor_cells(line, header))
            for header in headers
        )
    )
    parsed = lines.filter((F.trim(line) != "") & (line != line_header)).withColumn(
        "cells", evaluate_once(cells)
    )
    return parsed.select(
        *lines.drop("line_text").columns,
        "cells.sensor_id",
        parse_decimal_text(F.col("cells.temperature")).alias("temperature"),
        "cells.timestamp",
        parse_time_text(F.col("cells.timestamp")).alias("event_time"),
        F.col("cells._misfit").isNull().alias("well_formed"),
    )


def write_feature_folder(features: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the features as CSV. Nulls are written as empty cells and empty strings as ``""``."""
    columns = [
        name
        for name in StructType.fromDDL(FEATURE_FOLDER_SCHEMA).names
        if name in features.columns
    ]
    features.select(columns).write.mode("overwrite").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=MICROSECOND_FORMAT,
        timeZone="UTC",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(path)


def read_feature_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read feature CSV files with the declared types, taking column names and order from the header.

    A file with a different header fails the read. Large files are split unless a cell contains a line break.
    """
    # Use a null marker that no cell can contain, so only unquoted empty cells are read as null.
    options = {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex, "enforceSchema": False}
    fields_by_name = {
        field.name: field for field in StructType.fromDDL(FEATURE_FOLDER_SCHEMA)
    }
    columns = spark.read.options(**options).csv(path, multiLine=True).columns
    schema = StructType(
        [fields_by_name.get(name, StructField(name, StringType())) for name in columns]
    )
    multiline_df, split_df = (
        spark.read.options(**options).csv(path, schema, multiLine=flag)
        for flag in (True, False)
    )
    if split_df.rdd.getNumPartitions() <= 2 * multiline_df.rdd.getNumPartitions():
        return multiline_df
    unbalanced_quotes = spark.read.text(path, lineSep="\n").filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    return split_df if unbalanced_quotes.isEmpty() else multiline_df


def _headers_by_file(lines: DataFrame) -> DataFrame:
    """Return each non-blank file's ``_header``; null unless exactly one distinct line names the sensor columns."""
    line = F.col("line_text")
    checks = (
        line.contains(name) & line.rlike(rf'(^|,)\s*"?{name}"?\s*(,|$)')
        for name in _parse_header(SENSOR_HEADER)
    )
    counts = (
        lines.filter(F.trim(line) != "")
        .groupBy("_file", F.when(reduce(and_, checks), line).alias("found"))
        .count()
    )
    header = F.when(F.count("found") == 1, F.max("found")).alias("_header")
    return counts.groupBy("_file").agg(header, F.sum("count").alias(GROUP_SIZE))


def _parse_sensor_cells(line: Column, header: str) -> Column:
    """Parse a line into the three sensor fields in standard order, plus the corrupt-record field ``_misfit``."""
    sensor_cols = _parse_header(SENSOR_HEADER)
    header_cols = _parse_header(header)
    names_by_index = {header_cols.index(name): name for name in sensor_cols}
    names = [
        names_by_index.get(index, f"_other_{index}")
        for index in range(len(header_cols))
    ]
    schema = ", ".join(f"{name} string" for name in [*names, "_misfit"])
    options = {
        "escape": '"',
        "columnNameOfCorruptRecord": "_misfit",
        "maxColumns": _MAX_CELLS,
    }
    cells = F.from_csv(_truncate_extra_cells(line, len(names)), schema, options)
    if names == sensor_cols:
        return cells
    output_cols = [*sensor_cols, "_misfit"]
    return F.transform(
        F.array(cells),
        lambda row: F.struct(*(row[name].alias(name) for name in output_cols)),
    )[0]


def _truncate_extra_cells(line: Column, n_cells: int) -> Column:
    """Replace a very long line's extra cells with one empty cell, since exceeding ``maxColumns`` fails the job."""
    leading_cells = F.regexp_substr(
        line, F.lit(rf'\A(?:(?:"[^"]*+")*+[^,]*+,){{{n_cells}}}')
    )
    return F.coalesce(F.when(F.octet_length(line) >= _MAX_CELLS, leading_cells), line)


def _parse_header(header: str) -> list[str]:
    return [name.strip() for name in next(csv.reader([header], skipinitialspace=True))]
