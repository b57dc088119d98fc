"""Test query edge cases on small synthetic datasets against hand-calculated results."""

import math

import pytest

from emberline.plans import evaluation, features, ingestion, readings, scoring
from tests.archives import payload, write_threshold_model
from tests.support import at, read_rows, collect_sorted_tuples, write_table

DAY = at().date()


def minute(minutes: float):
    return at(minutes=minutes)


def write_readings(data_dir, rows: list[tuple]) -> str:
    """Stored readings from ``(sensor_id, temperature, time)``, numbered from 1. A time may also be raw text."""
    ts_strings = [
        ts.isoformat() if hasattr(ts, "isoformat") else ts for _, _, ts in rows
    ]
    records = [
        (reading_id, *row[:2], ts, DAY)
        for reading_id, (row, ts) in enumerate(zip(rows, ts_strings), start=1)
    ]
    write_table(data_dir, "sensor_readings", records)
    return str(data_dir)


def assert_rows_approx_equal(actual_df, expected: list[tuple]) -> None:
    approx_rows = [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected
    ]
    assert collect_sorted_tuples(actual_df) == approx_rows


@pytest.fixture(scope="module")
def plant(tmp_path_factory) -> str:
    """Write a dataset that yields eight scored readings and return its path.

    The scored IDs are 2 (LOW), 4 (HIGH), 5, 6 (LOW) and 7 for sensor a, 9 (HIGH) with a null sensor ID,
    and 11 and 12 for sensor b.
    """
    data_dir = tmp_path_factory.mktemp("plant")
    rows = [
        ("a", value, minute(n))
        for n, value in enumerate([20.0, 60.0, 999.9, 120.0, 20.0, 70.0, 20.0])
    ]
    rows += [
        (None, 20.0, minute(0)),
        (None, 150.0, minute(1)),
        *(("b", 20.0, minute(n)) for n in range(3)),
    ]
    faults = [
        *[(1, "a", minute(1), minute(4), "overheat", None)] * 2,
        (2, "a", minute(2.5), minute(3), "OVERHEAT", None),
        (3, "b", minute(2), minute(2), "stuck_probe", None),
        (4, None, minute(0), minute(9), "overheat", None),
        (5, "a", minute(5), None, None, None),
        (6, "a", minute(6), minute(5), None, None),
    ]
    records = [
        (1, 9, minute(1), "old"),
        (2, 1, minute(1), "lost tie"),
        *[(2, 2, minute(1), "won tie")] * 2,
    ]
    records += [(0, 1, at(minutes=3, microseconds=1), "later"), (9, 1, None, "no time")]
    devices = [
        (batch, seq, "a", 20.0, 40.0, None, ts, location, "Active")
        for batch, seq, ts, location in records
    ]
    write_table(
        data_dir,
        "device_records",
        [*devices, (3, 1, None, 20.0, 40.0, None, minute(0), "no sensor", "Active")],
    )
    write_table(data_dir, "fault_reports", faults)
    write_threshold_model(data_dir)
    return write_readings(data_dir, rows)


def test_alert_episodes_skip_invalid_readings_and_end_on_normal_readings(spark, plant):
    assert_rows_approx_equal(
        scoring.alert_episodes(spark, plant),
        [
            (2, "a", minute(1), minute(3), 2, 120.0, -0.28, "HIGH"),
            (6, "a", minute(5), minute(5), 1, 70.0, -0.03, "LOW"),
            (9, None, minute(1), minute(1), 1, 150.0, -0.28, "HIGH"),
        ],
    )


def test_top_anomalies_break_score_ties_by_reading_id(spark, plant):
    assert collect_sorted_tuples(
        scoring.top_anomalies(spark, plant), "alert_rank", "reading_id"
    ) == [(1, 4), (2, 9), (3, 2), (4, 6)]


def test_threshold_model_alert_is_attributed_only_to_temperature(spark, plant):
    assert_rows_approx_equal(
        scoring.alert_explanations(spark, plant)
        .filter("reading_id = 2")
        .drop("reading_id"),
        [
            ("max_recent_temp", 60.0, 4.0, -0.25, -0.25),
            ("min_recent_temp", 20.0, 0.0, -0.25, -0.25),
            ("moving_avg_temp", 40.0, 2.0, -0.25, -0.25),
            ("temp_change", 40.0, 2.0, -0.25, -0.25),
            ("temperature", 60.0, 4.0, -0.25, -0.125),
        ],
    )


def test_device_context_uses_latest_record_at_or_before_alert(spark, plant):
    actual = collect_sorted_tuples(
        scoring.alerts_with_device_context(spark, plant), "reading_id", "location_name"
    )
    assert actual == [(2, "won tie"), (4, "won tie"), (6, "later"), (9, None)]


def test_evaluation_counts_overlapping_and_duplicate_faults_once_and_score_ties_as_half(
    spark, plant
):
    # AUC: faulty readings 2, 4, 5 and 12 score lower than 2.5, 3.5, 1 and 1 of the four non-faulty readings.
    assert_rows_approx_equal(
        evaluation.detector_evaluation(spark, plant),
        [(1, 8, 4, 4, 2, 0.5, 0.5, 8 / 16)],
    )


def test_detection_delay_handles_closed_open_and_reversed_fault_intervals(spark, plant):
    assert_rows_approx_equal(
        evaluation.fault_detection_delay(spark, plant).drop("sensor_id", "started_at"),
        [
            (1, 3, 2, minute(1), 0.0, "HIGH"),
            (2, 1, 1, minute(3), 30.0, "HIGH"),
            (3, 1, 0, None, None, "OK"),
            *((fault_id, 0, 0, None, None, None) for fault_id in (4, 5, 6)),
        ],
    )


def test_fault_kind_grouping_is_case_insensitive(spark, plant):
    assert_rows_approx_equal(
        evaluation.detection_by_fault_kind(spark, plant),
        [
            (None, 2, 0, 0, None, None),
            ("overheat", 3, 2, 2, 100.0, 15.0),
            ("stuck_probe", 1, 1, 0, 0.0, None),
        ],
    )


def test_contamination_thresholds_are_interpolated_and_exclusive(spark, tmp_path):
    write_readings(
        tmp_path,
        [
            ("a", value, minute(n))
            for n, value in enumerate([20.0, 120.0, 60.0, *[20.0] * 19])
        ],
    )
    write_table(tmp_path, "fault_reports", [(1, "a", minute(2), minute(5), None, None)])
    assert_rows_approx_equal(
        evaluation.contamination_sweep(spark, write_threshold_model(tmp_path)),
        [
            (1, -0.45, 1, 0, 0.0, 0.0),
            (2, -0.4, 1, 0, 0.0, 0.0),
            (3, -0.35, 1, 0, 0.0, 0.0),
            (5, -0.25, 1, 0, 0.0, 0.0),
            (10, -0.125, 2, 1, 0.5, 0.25),
        ],
    )


def test_feature_drift_uses_population_stddev(spark, tmp_path):
    write_readings(
        tmp_path,
        [("a", 20.0, minute(0)), ("a", 10.0, minute(1)), ("a", 60.0, minute(2))],
    )
    assert_rows_approx_equal(
        features.feature_drift(spark, write_threshold_model(tmp_path)),
        [
            (DAY, "max_recent_temp", 2, 2.0, 2.0),
            (DAY, "min_recent_temp", 2, -1.0, 0.0),
            (DAY, "moving_avg_temp", 2, 0.25, 0.75),
            (DAY, "temp_change", 2, 0.0, 3.0),
            (DAY, "temperature", 2, 1.5, 2.5),
        ],
    )


def test_reporting_gap_must_exceed_thirty_minutes(spark, tmp_path):
    gap_end = at(minutes=60, microseconds=1)
    rows = [
        ("a", 20.0, minute(0)),
        *[("a", 20.0, minute(30))] * 2,
        ("a", -127.0, minute(45)),
        ("a", 20.0, gap_end),
    ]
    other_sensor_rows = [
        (None, 20.0, minute(0)),
        (None, 20.0, minute(99)),
        ("A", 20.0, minute(50)),
    ]
    data_dir = write_readings(tmp_path, rows + other_sensor_rows)
    assert collect_sorted_tuples(readings.reporting_gaps(spark, data_dir)) == [
        ("a", minute(30), gap_end, 1800.000001)
    ]


def test_quality_report_classifies_boundary_temperatures(spark, tmp_path):
    temperatures = [None, None, math.nan, math.nan, 0.0, -math.inf, 400.0, 399.9]
    rows = [
        *((None, value, minute(0)) for value in temperatures),
        (None, 399.9, "2025-02-30"),
        (None, 20.0, None),
    ]
    report_df = readings.reading_quality_report(
        spark, write_readings(tmp_path, [*rows, ("", 0.0, minute(0))])
    )
    assert_rows_approx_equal(
        report_df, [(None, 10, 4, 2, 1, 3, 2, 2, 30.0), ("", 1, 0, 1, 0, 0, 0, 0, 0.0)]
    )


def test_stuck_probe_requires_at_least_five_distinct_timestamps(spark, tmp_path):
    rows = [("a", 21.0, minute(n)) for n in (0, 1, 2, 3, 3, 3)] + [
        ("a", 22.0, minute(n)) for n in (4, 5, 6, 8, 9)
    ]
    data_dir = write_readings(
        tmp_path, [*rows, ("a", 999.9, minute(7)), ("a", 21.0, minute(10))]
    )
    assert collect_sorted_tuples(readings.stuck_probes(spark, data_dir)) == [
        ("a", minute(4), minute(9), 22.0, 5)
    ]


def test_stuck_probes_match_reported_faults(spark, medium_archive):
    runs = readings.stuck_probes(spark, medium_archive).toArrow().to_pylist()
    reports = [
        row
        for row in read_rows(medium_archive, "fault_reports")
        if row["sensor_id"] and row["ended_at"]
    ]
    faults_by_id = {
        row["fault_id"]: row
        for row in reports
        if (row["fault_kind"] or "").lower() == "stuck_probe"
    }
    matches = [
        (run_index, fault_id)
        for run_index, run in enumerate(runs)
        for fault_id, fault in faults_by_id.items()
        if run["sensor_id"] == fault["sensor_id"]
        and run["started_at"] <= fault["ended_at"]
        and fault["started_at"] <= run["ended_at"]
    ]
    matched_run_indices, matched_fault_ids = map(set, zip(*matches))
    assert len(matched_run_indices) >= 0.9 * len(runs)
    assert len(matched_fault_ids) >= 0.9 * len(faults_by_id)


def test_topic_health_deduplicates_redeliveries_and_treats_ten_minute_delay_as_on_time(
    spark, tmp_path
):
    delays_by_offset = {10: -5, 11: 600, 14: 600.000001, 15: 1}
    rows = [
        (0, offset, at(seconds=delay), payload("a", None, at()))
        for offset, delay in delays_by_offset.items()
    ]
    write_table(
        tmp_path,
        "topic_messages",
        [*rows, rows[2], (0, 17, at(), b"[]"), (1, 3, at(), None)],
    )
    report_df = ingestion.topic_health_report(spark, str(tmp_path))
    assert_rows_approx_equal(
        report_df, [(0, 6, 5, 3, 1, 1, 300.5), (1, 1, 1, 0, 1, 0, None)]
    )
