"""Test feature computation on small series against hand-calculated or brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from emberline.jobs.features import (
    build_feature_table,
    feature_table,
    merge_day_into_features,
)
from emberline.operators.elapsed import with_time_based_features
from emberline.operators.features import (
    DERIVED_COLUMNS,
    compute_point_in_time_features,
    filter_complete,
    get_latest_features,
    with_features,
    with_features_by_content,
)
from emberline.operators.readings import CONTENT_ID, filter_valid, with_event_time
from tests.support import at, make_df, make_stored_readings_df, collect_sorted_tuples


def make_valid_readings_df(spark, readings):
    return with_event_time(filter_valid(make_stored_readings_df(spark, readings)))


def compute_expected_features(
    readings, visible=lambda earlier, reading: True
) -> dict[int, tuple]:
    """Return the expected features by reading ID, using only predecessors that satisfy ``visible``."""
    sorted_readings = sorted(enumerate(readings, start=1), key=lambda item: item[1][2])
    expected = {}
    for index, (reading_id, reading) in enumerate(sorted_readings):
        series = [
            other[1]
            for _, other in sorted_readings[: index + 1]
            if other[0] == reading[0] and visible(other, reading)
        ]
        previous = (None, *series)[-2]
        recent = series[-3:]
        change = previous and reading[1] - previous
        expected[reading_id] = pytest.approx(
            (previous, change, sum(recent) / len(recent), max(recent), min(recent))
        )
    return expected


def collect_features_by_id(features_df) -> dict[int, tuple]:
    return {
        row[0]: row[1:]
        for row in collect_sorted_tuples(features_df, "reading_id", *DERIVED_COLUMNS)
    }


def make_late_arriving_readings(n_readings: int, late_share: float) -> list[tuple]:
    """Generate six days of readings, some with a load date that differs from the event date."""
    rng, readings = random.Random(n_readings), []
    for _ in range(n_readings):
        day = rng.randrange(6)
        load_day = rng.randrange(6) if rng.random() < late_share else day
        sensor_id = rng.choice(["busy", "busy", None, f"rare-{rng.randrange(30)}"])
        readings.append(
            (sensor_id, rng.uniform(10, 40), 1440 * day + rng.randrange(50), load_day)
        )
    return readings


def test_features_skip_invalid_readings_and_other_sensors(spark):
    readings = [
        ("a", 20.0, 0, 0),
        ("a", 999.9, 1, 0),
        ("b", 50.0, 2, 0),
        ("a", 26.0, 3, 0),
        ("a", 23.0, 9000, 0),
    ]
    features_df = with_features(
        make_valid_readings_df(spark, [*readings, ("a", 29.0, 9000, 0)])
    )
    assert collect_features_by_id(features_df) == {
        1: (None, None, 20.0, 20.0, 20.0),
        3: (None, None, 50.0, 50.0, 50.0),
        4: (20.0, 6.0, 23.0, 26.0, 20.0),
        5: (26.0, -3.0, 23.0, 26.0, 20.0),
        6: (23.0, 6.0, 26.0, 29.0, 23.0),
    }
    assert collect_sorted_tuples(filter_complete(features_df), "reading_id") == [
        (4,),
        (5,),
        (6,),
    ]


@pytest.mark.parametrize(
    ("days", "late_share"),
    [(range(6), 0.1), (range(6), 1.0), (range(2, 4), 0.3), ([5], 0.3)],
)
def test_point_in_time_features_exclude_readings_loaded_later(
    spark, tiny_tasks, days, late_share
):
    readings = make_late_arriving_readings(600, late_share)
    actual = collect_features_by_id(
        compute_point_in_time_features(
            make_valid_readings_df(spark, readings),
            [at(days=day).date() for day in days],
        )
    )
    expected = compute_expected_features(
        readings, visible=lambda earlier, reading: earlier[3] <= reading[3]
    )
    assert actual == {
        reading_id: values
        for reading_id, values in expected.items()
        if readings[reading_id - 1][3] in days
    }


def test_incremental_merge_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    readings = make_late_arriving_readings(300, 0.2)
    path = str(tmp_path / "features")
    stored_df = make_stored_readings_df(spark, readings)
    build_feature_table(stored_df.filter(F.col("load_date") < at(days=4).date()), path)
    for day in (4, 5, 5):
        merge_day_into_features(stored_df, at(days=day).date(), path)
    merged_df = feature_table(spark, path).read()
    assert merged_df.count() == len(readings)
    assert collect_features_by_id(merged_df) == compute_expected_features(readings)


def test_ineligible_reading_still_counts_as_predecessor(spark):
    valid_df = make_valid_readings_df(
        spark,
        [("a", 10.0, 0, 0), ("a", 20.0, 1, 0), ("a", 60.0, 2, 0), ("a", 90.0, 3, 0)],
    )
    latest_df = get_latest_features(valid_df, eligible=F.col("reading_id").isin(1, 3))
    assert collect_features_by_id(latest_df) == {3: (20.0, 40.0, 30.0, 60.0, 10.0)}


def test_trailing_window_includes_both_bounds_and_tied_timestamps(spark):
    valid_df = make_valid_readings_df(
        spark,
        [("a", 10.0, 1, 0), ("a", 40.0, 16, 0), ("a", 25.0, 16, 0), ("a", 31.0, 18, 0)],
    )
    features_df = with_time_based_features(valid_df)
    assert collect_sorted_tuples(
        features_df, "reading_id", "change_per_minute", "n_recent", *DERIVED_COLUMNS[2:]
    ) == [
        (1, None, 1, 10.0, 10.0, 10.0),
        (2, 2.0, 3, 25.0, 40.0, 10.0),
        (3, None, 3, 25.0, 40.0, 10.0),
        (4, 3.0, 3, 32.0, 40.0, 25.0),
    ]


def test_duplicates_are_numbered_consecutively_when_sensor_is_split(spark, tiny_tasks):
    duplicate_counts = {
        (None, None, 20.0): 150,
        (None, at(), 20.0): 3,
        ("a", at(), 20.0): 200,
        ("a", at(), 21.0): 70,
    }
    duplicate_counts |= {
        ("a", at(microseconds=micros), 20.0): 1 + micros % 3 for micros in range(1, 60)
    }
    records = [
        record for record, count in duplicate_counts.items() for _ in range(count)
    ]
    schema = "number int, sensor_id string, event_time timestamp, temperature double"
    valid_df = make_df(
        spark, [(i, *record) for i, record in enumerate(records)], schema
    )
    content_ids = collect_sorted_tuples(
        with_features_by_content(valid_df, ["number"]), *CONTENT_ID
    )
    assert len(content_ids) == len(records)
    assert set(content_ids) == {
        (*record, i + 1)
        for record, count in duplicate_counts.items()
        for i in range(count)
    }
