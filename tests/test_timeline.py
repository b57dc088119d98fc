"""Temporal joins between readings and faults match a brute-force pairwise comparison."""

import pytest

from emberline.functions.times import MINUTE
from emberline.operators.timeline import filter_during_faults, with_upcoming_fault
from emberline.plans.inputs import load_valid_readings
from emberline.sources.tables import read_table
from tests.support import at, make_df, collect_sorted_tuples


@pytest.fixture
def readings(spark, odd_archive):
    return load_valid_readings(spark, odd_archive)


@pytest.fixture
def faults(spark, odd_archive):
    return read_table(spark, odd_archive, "fault_reports")


def compute_expected_matches(readings_df, faults_df, predicate) -> list[tuple]:
    fault_rows = faults_df.collect()
    return sorted(
        (reading.reading_id,)
        for reading in readings_df.dropna().collect()
        if any(
            fault.sensor_id == reading.sensor_id
            and predicate(reading.event_time, fault)
            for fault in fault_rows
        )
    )


def test_overlapping_faults_do_not_duplicate_readings(readings, faults, tiny_tasks):
    def is_during_fault(event_time, fault) -> bool:
        return (
            fault.ended_at is not None
            and fault.started_at <= event_time <= fault.ended_at
        )

    assert collect_sorted_tuples(
        filter_during_faults(readings, faults), "reading_id"
    ) == compute_expected_matches(readings, faults, is_during_fault)


def test_with_upcoming_fault_labels_each_reading_once(readings, faults):
    def is_within_horizon(event_time, fault) -> bool:
        return 0 < (fault.started_at - event_time).total_seconds() <= 1800

    labelled_df = with_upcoming_fault(readings, faults, 30 * MINUTE, "ahead")
    assert labelled_df.count() == readings.count()
    assert collect_sorted_tuples(
        labelled_df.filter("ahead"), "reading_id"
    ) == compute_expected_matches(readings, faults, is_within_horizon)


def test_horizon_excludes_start_and_includes_end(spark):
    event_times = [
        at(minutes=10, microseconds=-1),
        at(minutes=10),
        at(minutes=40, microseconds=-1),
        at(minutes=40),
    ]
    rows = [
        (reading_id, "a", event_time)
        for reading_id, event_time in enumerate(event_times)
    ]
    readings_df = make_df(
        spark, rows, "reading_id int, sensor_id string, event_time timestamp"
    )
    faults_df = make_df(
        spark, [("a", at(minutes=40))], "sensor_id string, started_at timestamp"
    )
    assert collect_sorted_tuples(
        with_upcoming_fault(readings_df, faults_df, 30 * MINUTE, "ahead").filter(
            "ahead"
        ),
        "reading_id",
    ) == [(1,), (2,)]
