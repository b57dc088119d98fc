"""Tests for sensor CSV input and feature folder I/O. The malformed lines are synthetic."""

import pytest

from emberline.jobs.features import load_feature_matrix, run_csv_feature_job
from emberline.session import spark_setting
from emberline.sources.csv_files import (
    read_feature_folder,
    read_sensor_csv,
    write_feature_folder,
)
from tests.archives import CSV_EDGE_CASE_SENSORS, EDGE_CASE_SENSORS
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_sorted_tuples,
    written_plans,
)


@pytest.fixture
def exports(tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    return exports_dir


def test_sensor_features_span_files_and_rerun_overwrites_output(
    spark, exports, tmp_path
):
    (exports / "late.csv").write_bytes(
        b"sensor_id,temperature,timestamp\r\na,30,2025-04-01 02:02:00+02:00\r\n"
    )
    (exports / "early.csv").write_text(
        "sensor_id,temperature,timestamp\na,20,2025-04-01\nlink lost\n\na,ERR,soon\n"
    )
    features_dir = str(tmp_path / "features")
    for _ in range(2):
        run_csv_feature_job(spark, str(exports), features_dir)
    assert collect_sorted_tuples(read_feature_folder(spark, features_dir)) == [
        ("a", 20.0, "2025-04-01", at(), None, None, 20.0, 20.0, 20.0, 1),
        (
            "a",
            30.0,
            "2025-04-01 02:02:00+02:00",
            at(minutes=2),
            20.0,
            10.0,
            25.0,
            30.0,
            20.0,
            1,
        ),
    ]
    with written_plans() as plans:
        assert load_feature_matrix(spark, features_dir)[1:] == (2, 1)
    assert ["Exchange" in plan for plan in plans] == [False]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_resolves_column_positions_from_header(spark, exports, encoding):
    (exports / "one.csv").write_text(
        'timestamp,unit, temperature,"sensor_id"\n2025-04-01,C,20.5,"a,b"\n', encoding
    )
    assert collect_sorted_tuples(read_sensor_csv(spark, str(exports))) == [
        ("a,b", 20.5, "2025-04-01", at(), True)
    ]


def test_resolves_headers_per_file(spark, exports):
    (exports / "usual.csv").write_text(
        "sensor_id,temperature,timestamp\na,20,2025-04-01\n"
    )
    (exports / "turned.csv").write_text(
        "\n  \ntimestamp,sensor_id,temperature\n2025-04-01,b,21\n"
    )
    (exports / "wide.csv").write_text(
        "unit,temperature,timestamp,sensor_id\nC,22,2025-04-01,c\nC,23\n"
    )
    (exports / "blank.csv").write_text("\n")
    assert collect_sorted_tuples(
        read_sensor_csv(spark, str(exports)).drop("timestamp")
    ) == [
        (None, 23.0, None, False),
        ("a", 20.0, at(), True),
        ("b", 21.0, at(), True),
        ("c", 22.0, at(), True),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "id,value,time",
        "sensor_id,temperature,timestamp\ntemperature,timestamp,sensor_id",
    ],
)
def test_missing_or_ambiguous_header_raises_with_file_name(spark, exports, text):
    (exports / "usual.csv").write_text(
        "sensor_id,temperature,timestamp\na,20,2025-04-01\n"
    )
    (exports / "unclear.csv").write_text(f"{text}\na,20,2025-04-01\n")
    with pytest.raises(ValueError, match="unclear.csv needs exactly one header"):
        read_sensor_csv(spark, str(exports))


@pytest.mark.parametrize(
    "sensor_id, is_split", [("plain", True), ("two\nlines", False)]
)
def test_large_feature_file_is_split_unless_it_has_multiline_fields(
    spark, exports, sensor_id, is_split
):
    (exports / "large.csv").write_text(
        "sensor_id,temperature\n" + f'"{sensor_id}",20\n' * 2000
    )
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", 4000):
        features = read_feature_folder(spark, str(exports))
        assert (
            collect_sorted_tuples(features),
            features.rdd.getNumPartitions() > 1,
        ) == ([(sensor_id, 20.0)] * 2000, is_split)


def test_feature_folder_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (sensor_id, 0.1 + 0.2, at(microseconds=1), None)
        for sensor_id in EDGE_CASE_SENSORS + CSV_EDGE_CASE_SENSORS
    ]
    features = make_df(
        spark,
        rows,
        "sensor_id string, temperature double, event_time timestamp, prev_temp double",
    )
    write_feature_folder(features, str(tmp_path / "features"))
    assert_same_rows(
        read_feature_folder(spark, str(tmp_path / "features")), features, tolerance=0
    )


def test_loads_externally_written_feature_folder_by_header(spark, exports):
    header = "unit,event_time,sensor_id,min_recent_temp,max_recent_temp,moving_avg_temp,temp_change,temperature"
    lines = [
        f"C,2025-04-01T02:00:00.000+02:00,a,1,2,3,{change},5"
        for change in ("4", "", "NaN")
    ]
    (exports / "part-0.csv").write_text("\n".join([header, *lines]))
    matrix = load_feature_matrix(spark, str(exports))
    assert (collect_sorted_tuples(matrix.rows.drop("copy_no")), matrix.n_loaded) == (
        [("a", at(), 5, 4, 3, 2, 1)],
        3,
    )
