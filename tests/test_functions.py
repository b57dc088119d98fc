"""Test column expressions for timestamps, numbers, JSON and severity. The malformed inputs are synthetic."""

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from emberline.functions import grading, times
from emberline.functions.json_text import with_json_array, with_json_object
from emberline.session import spark_setting
from tests.support import at, evaluate_column_function, make_df

VALID_TIMESTAMPS = {
    "2025-04-01": at(),
    " 2025-04-01 10:00:00.5 ": at(hours=10, milliseconds=500),
    "2025-04-01T10:00:00.000001Z": at(hours=10, microseconds=1),
    "2025-04-01T12:00:00+02:00": at(hours=10),
    "2025-03-31T22:30:00-03:30": at(hours=2),
    "2025-03-09T02:30:00": datetime.datetime(2025, 3, 9, 2, 30),
    "1969-12-31T23:59:59.999999": datetime.datetime(1969, 12, 31, 23, 59, 59, 999999),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2025",
    "10:00:00",
    "01-04-2025",
    "2025-4-1",
    "2025-02-30",
    "2025-04-01Z",
    "2025-04-01T10:00",
    "2025-04-01T27:00:00",
    "2025-04-01T10:00:00.1234567",
    "2025-04-01T10:00:00 UTC",
    "2025-04-01T10:00:00\n",
]


@pytest.fixture(params=["UTC", "America/St_Johns"])
def any_zone(spark, request):
    with spark_setting(spark, "spark.sql.session.timeZone", request.param):
        yield


def test_timestamps_are_parsed_as_utc(spark, any_zone):
    assert evaluate_column_function(
        spark, times.parse_time_text, VALID_TIMESTAMPS, "string"
    ) == list(VALID_TIMESTAMPS.values())


def test_invalid_timestamps_parse_to_null(spark, any_zone):
    assert set(
        evaluate_column_function(
            spark, times.parse_time_text, INVALID_TIMESTAMPS, "string"
        )
    ) == {None}


def test_timestamps_are_formatted_in_utc(spark, any_zone):
    timestamps = list(VALID_TIMESTAMPS.values())
    assert evaluate_column_function(spark, times.iso_text, timestamps, "timestamp") == [
        ts.isoformat() for ts in timestamps
    ]
    assert evaluate_column_function(
        spark, times.compact_text, timestamps, "timestamp"
    ) == [f"{ts:%Y%m%d_%H%M%S}" for ts in timestamps]
    assert evaluate_column_function(spark, times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_compact_format_parses_only_valid_timestamps(spark, any_zone):
    inputs = ["20250401_100000", "20250230_000000", "20250401_1000", "x20250401_100000"]
    assert evaluate_column_function(
        spark, times.parse_compact_text, inputs, "string"
    ) == [at(hours=10), None, None, None]


def test_temperature_bounds_are_exclusive(spark):
    cases = [
        (None, "missing"),
        (math.nan, "missing"),
        (-math.inf, "too_low"),
        (0.0, "too_low"),
        (1e-9, None),
    ]
    cases += [(399.99, None), (400.0, "too_high"), (math.inf, "too_high")]
    values, expected = map(list, zip(*cases))
    assert (
        evaluate_column_function(spark, grading.temperature_defect, values, "double")
        == expected
    )
    assert list(
        map(
            bool,
            evaluate_column_function(spark, grading.is_plausible, values, "double"),
        )
    ) == [not reason for reason in expected]


def test_score_at_threshold_gets_lower_severity(spark):
    severity_by_score = {
        -0.21: "HIGH",
        -0.2: "MEDIUM",
        -0.06: "MEDIUM",
        -0.05: "LOW",
        -0.01: "LOW",
        0.0: "OK",
        None: None,
    }
    assert evaluate_column_function(
        spark, grading.severity, severity_by_score, "double"
    ) == list(severity_by_score.values())


def parse_json(spark, parser, payloads) -> list:
    df = make_df(spark, enumerate(payloads), "place int, text string")
    return [
        row.found
        for row in parser(df, "found", F.col("text"), "a double, b string")
        .orderBy("place")
        .collect()
    ]


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        '{"a": 1, "b": "x"}',
        '{"a": "1", "b": "x"}',
        '{"a": [1, {"b": "y"}], "b": "x"}',
        '{"A": 1}',
        " {}\n",
    ]
    assert parse_json(spark, with_json_object, payloads) == [
        (1, "x"),
        (None, "x"),
        (None, "x"),
        *[(None, None)] * 2,
    ]


def test_accepts_only_a_single_json_object(spark):
    payloads = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{}, "seal": 1}',
    ]
    assert parse_json(spark, with_json_object, payloads) == [None] * len(payloads)


def test_accepts_only_a_single_json_array_of_objects(spark):
    payloads = [
        "[]",
        '[{"a": "bad"}, {"a": 2}]',
        "{}",
        "[1]",
        "[{}, null]",
        "[[]]",
        "[{}][]",
        "[{},]",
    ]
    assert parse_json(spark, with_json_array, payloads) == [
        [],
        [(None, None), (2, None)],
        *[None] * 6,
    ]
