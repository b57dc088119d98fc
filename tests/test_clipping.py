"""Tests that single-task and distributed sigma clipping both match a pure-Python reference."""

import random
import statistics

import pytest

from emberline.operators.clipping import compute_clipped_baselines
from emberline.session import TASK_ROWS_SETTING, spark_setting
from tests.support import make_df


def reference_sigma_clip(temperatures: list[float]) -> tuple:
    retained, n_iterations = temperatures, 0
    while True:
        mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * stddev + 1e-9
        ]
        if inliers == retained:
            return len(temperatures), len(retained), n_iterations, mean, stddev
        retained, n_iterations = inliers, n_iterations + 1


@pytest.mark.parametrize(
    "task_rows", [100_000, 1], ids=["within tasks", "across tasks"]
)
def test_baselines_match_per_sensor_reference(spark, task_rows):
    rng = random.Random(2)
    series = {
        f"s{size}": [round(20 + rng.expovariate(1) ** 3, 2) for _ in range(size)]
        for size in range(1, 150)
    }
    series |= {None: [25.1] * 30 + [300.0], "steady": [0.1 + 0.2] * 7}
    readings = [
        (sensor_id, value) for sensor_id, values in series.items() for value in values
    ]
    with spark_setting(spark, TASK_ROWS_SETTING, task_rows):
        baselines = compute_clipped_baselines(
            make_df(spark, readings, "sensor_id string, temperature double")
        ).collect()
    expected = {
        sensor_id: pytest.approx(reference_sigma_clip(values), rel=1e-9, abs=0)
        for sensor_id, values in series.items()
    }
    assert {row.sensor_id: row[1:] for row in baselines} == expected
