"""Tests that daily jobs over a long history read only the partitions they need and match full-scan results."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberline.detector.model import MODELS_PER_PASS, ForestSettings
from emberline.detector.scoring import score
from emberline.detector.training import fit
from emberline.jobs.alerts import daily_alert_table, run_daily_alerts
from emberline.jobs.detection import retrain_daily
from emberline.jobs.features import (
    build_feature_table,
    feature_table,
    merge_day_into_features,
)
from emberline.operators.features import FEATURES, filter_complete, with_features
from emberline.operators.readings import filter_valid, with_event_time
from tests.archives import write_threshold_model
from tests.support import (
    assert_same_rows,
    at,
    make_stored_readings_df,
    collect_sorted_tuples,
    written_plans,
)

DAYS = [at(days=day).date() for day in range(66)]


@pytest.fixture
def stored(spark, tmp_path):
    """Provide 40 readings per day, ending in a spike, plus a sensor that reports only on day 10 and the last day."""
    readings = [
        ("a", 20.0 + (day + 3 * n) % 7 + 100 * (n == 39), 1440 * day + n, day)
        for day in range(66)
        for n in range(40)
    ]
    readings += [("rare", 30.0, 1440 * 10, 10), ("rare", 130.0, 1440 * 65, 65)]
    make_stored_readings_df(spark, readings).coalesce(1).write.partitionBy(
        "load_date"
    ).parquet(str(tmp_path / "readings"))
    return spark.read.parquet(str(tmp_path / "readings"))


def corrupt_partitions(table_dir: Path, partition_column: str, days: list) -> None:
    """Overwrite the files in the given date partitions with invalid bytes so that reading them fails."""
    for day in days:
        for file in (table_dir / f"{partition_column}={day}").glob("*.parquet"):
            file.write_bytes(b"x" * file.stat().st_size)


def test_daily_alerts_prune_load_partitions_using_index(spark, stored, tmp_path):
    models = write_threshold_model(tmp_path)
    path = str(tmp_path / "alerts")
    run_daily_alerts(stored, models, path, last_date=DAYS[-2])
    corrupt_partitions(tmp_path / "readings", "load_date", DAYS[:10] + DAYS[11:-3])
    run_daily_alerts(stored, models, path, DAYS[-1], DAYS[-1])
    alerts = daily_alert_table(spark, path).read()
    assert collect_sorted_tuples(alerts.filter("sensor_id = 'a'"), "run_date") == [
        (day,) for day in DAYS
    ]
    assert collect_sorted_tuples(
        alerts.filter("sensor_id = 'rare'"), "run_date", "temp_change"
    ) == [(DAYS[-1], 100.0)]


def test_feature_merge_prunes_partitions_using_index(spark, stored, tmp_path):
    table = feature_table(spark, str(tmp_path / "features"))
    pruned_days = DAYS[:10] + DAYS[11:-3]
    expected = (
        with_features(with_event_time(stored))
        .filter(~F.col("load_date").isin(pruned_days))
        .drop("timestamp_text")
    )
    expected = expected.toArrow()
    build_feature_table(stored.filter(F.col("load_date") < DAYS[-1]), table.path)
    corrupt_partitions(tmp_path / "features", "event_date", pruned_days)
    corrupt_partitions(tmp_path / "readings", "load_date", DAYS[:-1])
    merge_day_into_features(stored, DAYS[-1], table.path)
    assert_same_rows(
        table.read().filter(~F.col("event_date").isin(pruned_days))[
            expected.column_names
        ],
        expected,
    )


def test_daily_retraining_prunes_partitions_in_each_pass(spark, stored, tmp_path):
    matrix = filter_complete(with_features(with_event_time(filter_valid(stored))))
    settings = ForestSettings(n_estimators=3)
    with written_plans() as plans:
        scored_df = retrain_daily(matrix, str(tmp_path / "models"), settings)
    scoring_plans = [plan for plan in plans if "ArrowEvalPython" in plan]
    assert len(scoring_plans) == 2 * (len(DAYS) // MODELS_PER_PASS + 1)
    assert all(plan.count("FileScan") == 1 for plan in scoring_plans)
    assert all(
        re.search(r"PartitionFilters: \[[^]]*load_date", plan) for plan in scoring_plans
    )

    model = fit(
        matrix.filter(F.col("load_date").isin(DAYS[-8:-1])),
        ["reading_id"],
        FEATURES,
        settings,
    ).model
    expected = score(matrix.filter(F.col("load_date") == DAYS[-1]), model)
    assert_same_rows(
        scored_df.filter(F.col("load_date") == DAYS[-1])[expected.columns], expected
    )
    assert collect_sorted_tuples(scored_df.select("load_date").distinct()) == [
        (day,) for day in DAYS[7:]
    ]
