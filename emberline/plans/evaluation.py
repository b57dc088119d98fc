"""Queries that calibrate saved models and evaluate them against faults logged by maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.detector.evaluation import (
    is_below_threshold,
    compare_models,
    coverage_by_fault_kind,
    compute_detection_delays,
    sweep_contamination,
)
from emberline.detector.model import DEFAULT_SETTINGS
from emberline.detector.scoring import raw_score
from emberline.detector.store import ModelStore
from emberline.operators.quantiles import overall_quantiles
from emberline.plans.inputs import (
    IDENTITY_COLUMNS,
    load_matrix_and_model,
    matrix_rows,
    load_scored_readings,
)
from emberline.sources.scratch import stage
from emberline.sources.tables import read_table

_THRESHOLD_ACCURACY = 25_000


def contamination_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact raw score threshold for the most anomalous 5% of readings, alongside the saved threshold."""
    matrix, model = load_matrix_and_model(spark, data_dir)
    scores = stage(matrix.select(raw_score(model).alias("raw_score")))
    (threshold,) = overall_quantiles(
        scores, "raw_score", [DEFAULT_SETTINGS.contamination]
    )
    return scores.agg(
        F.lit(model.model_id).cast("long").alias("model_id"),
        F.lit(model.score_offset).alias("saved_offset"),
        F.count("*").alias("n_scored"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.count_if(is_below_threshold(threshold)).alias("n_below"),
    )


def approx_contamination_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the contamination threshold from a single-pass sketch, with at most 0.004% rank error."""
    matrix, model = load_matrix_and_model(spark, data_dir)
    return matrix.select(raw_score(model).alias("raw_score")).agg(
        F.lit(model.model_id).cast("long").alias("model_id"),
        F.count("*").alias("n_scored"),
        F.percentile_approx(
            "raw_score", DEFAULT_SETTINGS.contamination, _THRESHOLD_ACCURACY
        ).alias("threshold"),
    )


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert volume and fault coverage across contamination levels to help choose one."""
    scores = stage(
        load_scored_readings(spark, data_dir).select(*IDENTITY_COLUMNS, "raw_score")
    )
    return sweep_contamination(scores, read_table(spark, data_dir, "fault_reports"))


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's precision, recall and ROC AUC against the logged faults."""
    faults = read_table(spark, data_dir, "fault_reports")
    return compare_models(
        stage(matrix_rows(spark, data_dir)), faults, ModelStore(spark, data_dir)
    )


def fault_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the latest model raised an alert during each logged fault, and the detection delay."""
    return compute_detection_delays(
        *load_matrix_and_model(spark, data_dir),
        read_table(spark, data_dir, "fault_reports"),
    )


def detection_by_fault_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest model's detection rate for each kind of logged fault."""
    return coverage_by_fault_kind(
        *load_matrix_and_model(spark, data_dir),
        read_table(spark, data_dir, "fault_reports"),
    )
