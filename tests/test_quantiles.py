"""Test exact quantiles and the error bounds of approximate aggregates."""

import datetime

import numpy as np
import pytest

from emberline.operators.quantiles import exact_quantiles, overall_quantiles
from emberline.operators.sketches import BAND_QUANTILES
from emberline.plans.evaluation import approx_contamination_threshold
from emberline.plans.inputs import load_scored_readings, load_valid_readings
from emberline.plans.readings import approx_active_sensors, approx_temperature_quantiles
from tests.support import at, make_df, collect_sorted_tuples, write_table

PROBABILITIES = [0.0, 0.05, 0.5, 0.999, 1.0]


@pytest.fixture(params=["odd_archive", "medium_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(
    estimate: float, values: np.ndarray, probability: float, rank_error: float
) -> None:
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_exact_quantiles_match_numpy(spark, tiny_tasks):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.standard_cauchy(30_000),
        "tied": rng.integers(3, size=5000),
        None: [4, 1],
        "one": [7],
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = make_df(
        spark, [*rows, ("wide", None), ("empty", None)], "key string, value double"
    )
    actual = {
        row[:2]: row.quantile
        for row in exact_quantiles(df, "value", PROBABILITIES, by=["key"]).collect()
    }
    expected = {
        (key, probability): np.quantile(values, probability)
        for key, values in groups.items()
        for probability in PROBABILITIES
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_quantile_of_all_null_column_is_null(spark):
    assert overall_quantiles(
        make_df(spark, [(None,)], "value double"), "value", [0.5]
    ) == [None]


def test_approx_temperature_quantiles_are_within_rank_error(spark, archive):
    valid_pdf = load_valid_readings(spark, archive).toPandas()
    bands = approx_temperature_quantiles(spark, archive).collect()
    assert len(bands) == valid_pdf.sensor_id.nunique(dropna=False)
    for band in bands:
        temperatures = valid_pdf.temperature[
            (
                valid_pdf.sensor_id.isna()
                if band.sensor_id is None
                else valid_pdf.sensor_id == band.sensor_id
            )
        ]
        assert band.n_readings == len(temperatures)
        for name, probability in BAND_QUANTILES.items():
            assert_rank_within(band[name], temperatures, probability, 0.005)


def test_approx_threshold_is_within_rank_error(spark, archive):
    scores = (
        load_scored_readings(spark, archive).select("raw_score").toPandas().raw_score
    )
    (estimate,) = approx_contamination_threshold(spark, archive).collect()
    assert estimate.n_scored == len(scores)
    assert_rank_within(estimate.threshold, scores, 0.05, 0.0001)


def test_active_sensors_are_counted_over_seven_calendar_days(spark, tmp_path):
    sensors_by_day = {
        0: [f"s{i}" for i in range(30_000)],
        6: ["s1", "S1", "s1 ", ""] * 2,
        7: ["s1"],
        30: ["s2"],
    }
    rows = [
        (sensor_id, 20.0, None, at(days=day).date())
        for day, sensor_ids in sensors_by_day.items()
        for sensor_id in sensor_ids
    ]
    rows += [
        (None, 20.0, None, at(days=8).date()),
        ("broken", 999.9, None, at(days=7).date()),
    ]
    write_table(
        tmp_path,
        "sensor_readings",
        [(reading_id, *row) for reading_id, row in enumerate(rows)],
    )
    actual = collect_sorted_tuples(approx_active_sensors(spark, str(tmp_path)))
    assert [row[0] - at().date() for row in actual] == list(
        map(datetime.timedelta, sensors_by_day)
    )
    for (_, n_readings, *estimates), (day, sensor_ids) in zip(
        actual, sensors_by_day.items()
    ):
        weekly_sensor_ids = {
            sensor_id
            for other_day in sensors_by_day
            if 0 <= day - other_day < 7
            for sensor_id in sensors_by_day[other_day]
        }
        assert n_readings == len(sensor_ids)
        assert estimates == pytest.approx(
            [len(set(sensor_ids)), len(weekly_sensor_ids)], rel=0.05
        )
