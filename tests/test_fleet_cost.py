"""Test that per-sensor model fitting uses every core, even when the input is small."""

from pyspark.sql import functions as F

from emberline.detector.model import ForestSettings
from emberline.detector.per_group import score_per_sensor
from emberline.operators.features import FEATURES
from emberline.sources.scratch import stage


def test_fitting_many_small_sensor_groups_uses_all_cores(spark):
    feature_cols = [
        (F.col("id") * (i + 2) % 101).cast("double").alias(name)
        for i, name in enumerate(FEATURES)
    ]
    sensor_id = F.nullif((F.col("id") % 40).cast("string"), F.lit("0")).alias(
        "sensor_id"
    )
    matrix_df = stage(
        spark.range(800).select(
            F.col("id").alias("reading_id"), sensor_id, *feature_cols
        )
    )
    scored_df = score_per_sensor(
        matrix_df, ForestSettings(n_estimators=5, max_samples=16)
    )
    rows = scored_df.select(
        "reading_id", "own_model", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.reading_id for row in rows if row.own_model) == list(range(800))
    assert len({row.task for row in rows}) == spark.sparkContext.defaultParallelism
