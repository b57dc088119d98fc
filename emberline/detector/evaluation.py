"""Evaluate detectors against the maintenance fault log. Inputs are scanned repeatedly and should be materialised."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.detector.model import Model
from emberline.detector.scoring import score, score_by_model
from emberline.detector.store import ModelStore
from emberline.functions.grading import ALERT_SEVERITIES, NO_ALERT
from emberline.functions.numbers import percentage
from emberline.functions.times import seconds_between
from emberline.operators.features import FEATURES, READING_ORDER, SENSOR_KEY
from emberline.operators.quantiles import overall_quantiles
from emberline.operators.series import Fold, Series
from emberline.operators.timeline import (
    filter_during_faults,
    filter_near_faults,
    summarize_faults,
)
from emberline.sources.scratch import stage

SWEEP_PERCENTAGES = (1, 2, 3, 5, 10)

# Scores within this tolerance are treated as equal.
SCORE_TOLERANCE = 1e-9

_FAULTY_COPY = "_faulty_copy"


def is_below_threshold(threshold: float | None) -> Column:
    """Return whether ``raw_score`` is below the threshold by more than ``SCORE_TOLERANCE``."""
    return F.col("raw_score") < F.lit(threshold) - SCORE_TOLERANCE


def sweep_contamination(
    scores_df: DataFrame,
    faults_df: DataFrame,
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
) -> DataFrame:
    """Compute the ``raw_score`` threshold, alert counts, precision and recall for each contamination percentage."""
    thresholds = overall_quantiles(
        scores_df, "raw_score", [pct / 100 for pct in percentages]
    )
    is_faulty_copy = F.col(_FAULTY_COPY)
    result_structs = []
    for pct, threshold in zip(percentages, thresholds):
        is_alert = is_below_threshold(threshold)
        param_cols = [
            F.lit(pct).alias("contamination_pct"),
            F.lit(threshold).cast("double").alias("threshold"),
        ]
        metric_cols = _precision_recall_columns(
            F.count_if(is_alert & ~is_faulty_copy),
            F.count_if(is_alert & is_faulty_copy),
            F.count_if(is_faulty_copy),
        )
        result_structs.append(F.struct(*param_cols, *metric_cols))
    return (
        _with_faulty_copies(scores_df, faults_df)
        .agg(F.array(*result_structs).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def compare_models(
    features_df: DataFrame, faults_df: DataFrame, store: ModelStore
) -> DataFrame:
    """Compute precision, recall and ROC AUC for every saved model on a feature matrix."""
    eval_df = _with_faulty_copies(features_df, faults_df)
    score_counts_df = reduce(
        DataFrame.unionByName,
        [stage(_count_by_score(eval_df, models)) for models in store.in_passes()],
    )
    n_faulty, n_healthy, n_alerts, n_true_positives = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("n_positive", "n_negative", "n_alerts", "n_hits")
    )
    all_models_df = (
        store.params.read()
        .select("model_id")
        .unionByName(score_counts_df, allowMissingColumns=True)
    )
    metrics_df = all_models_df.groupBy("model_id").agg(
        (n_faulty + n_healthy).alias("n_scored"),
        n_faulty.alias("n_faulty"),
        *_precision_recall_columns(n_alerts, n_true_positives, n_faulty),
    )
    return metrics_df.join(
        area_under_roc(score_counts_df, by=["model_id"]), "model_id", "left"
    )


def compute_detection_delays(
    features_df: DataFrame, model: Model, faults_df: DataFrame
) -> DataFrame:
    """Compute each fault's scored reading count, alert count, worst severity and time to first alert.

    The feature matrix is scanned once, and only readings near a fault are scored.
    """
    scored_df = stage(
        score(filter_near_faults(features_df, faults_df), model).select(
            *SENSOR_KEY, *READING_ORDER, "severity"
        )
    )
    severity = F.col("severity")
    severities = (*ALERT_SEVERITIES, NO_ALERT)
    count_conditions = {f"n_{name}": severity == name for name in severities}
    return summarize_faults(
        faults_df,
        scored_df,
        count_conditions,
        first_times={"first_alert_at": severity != NO_ALERT},
    ).select(
        "fault_id",
        "sensor_id",
        "started_at",
        sum(map(F.col, count_conditions)).alias("n_scored"),
        sum(F.col(f"n_{name}") for name in ALERT_SEVERITIES).alias("n_alerts"),
        "first_alert_at",
        seconds_between("started_at", "first_alert_at").alias("delay_seconds"),
        F.coalesce(
            *[F.when(F.col(f"n_{name}") > 0, name) for name in severities]
        ).alias("worst_severity"),
    )


def coverage_by_fault_kind(
    features_df: DataFrame, model: Model, faults_df: DataFrame
) -> DataFrame:
    """Compute the detection rate and mean delay per fault kind (case-insensitive), over faults that have readings."""
    fault_kinds_df = faults_df.select(
        "fault_id", F.lower("fault_kind").alias("fault_kind")
    ).distinct()
    delays_df = compute_detection_delays(features_df, model, faults_df).join(
        fault_kinds_df, "fault_id"
    )
    n_observed = F.count_if(F.col("n_scored") > 0)
    n_detected = F.count("first_alert_at")
    return delays_df.groupBy("fault_kind").agg(
        F.count("*").alias("n_faults"),
        n_observed.alias("n_observed"),
        n_detected.alias("n_caught"),
        percentage(n_detected, n_observed).alias("caught_pct"),
        F.avg("delay_seconds").alias("avg_delay_seconds"),
    )


def area_under_roc(
    score_counts_df: DataFrame, by: Sequence[str] = (), n_levels: int | None = None
) -> DataFrame:
    """Compute ``auc`` per group: the fraction of (positive, negative) pairs where the positive has a lower ``level``.

    ``score_counts_df`` has ``n_positive`` and ``n_negative`` for each group and ``level``. Ties count as 0.5.
    Pairs are counted with a cumulative sum and never materialised.
    """
    positives = F.col("n_positive")
    negatives = F.col("n_negative").cast("double")
    series = Series(
        score_counts_df.withColumn("_all", F.lit(0)),
        by or ["_all"],
        ["level"],
        n_levels,
    )
    cumulative_df = series.running({"_positives_so_far": Fold(F.sum, positives)})
    concordant_pairs = F.sum(negatives * (F.col("_positives_so_far") - positives / 2))
    return cumulative_df.groupBy(*by).agg(
        F.try_divide(concordant_pairs, F.sum(negatives) * F.sum(positives)).alias("auc")
    )


def _precision_recall_columns(
    n_alerts: Column, n_true_positives: Column, n_faulty: Column
) -> list[Column]:
    return [
        n_alerts.alias("n_alerts"),
        n_true_positives.alias("n_hits"),
        F.try_divide(n_true_positives, n_alerts).alias("alert_precision"),
        F.try_divide(n_true_positives, n_faulty).alias("fault_recall"),
    ]


def _with_faulty_copies(readings_df: DataFrame, faults_df: DataFrame) -> DataFrame:
    """Union all readings with flagged copies of those taken during a fault, to avoid joining labels to every row."""
    faulty_df = filter_during_faults(readings_df, faults_df).withColumn(
        _FAULTY_COPY, F.lit(True)
    )
    return readings_df.withColumn(_FAULTY_COPY, F.lit(False)).unionByName(faulty_df)


def _count_by_score(eval_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Count faulty readings, healthy readings, alerts and true positives per model and score."""
    is_faulty_copy = F.col(_FAULTY_COPY)
    is_alert = F.col("is_ml_anomaly")
    model_ids = F.array(*[F.lit(model.model_id).cast("long") for model in models])
    scored_df = score_by_model(
        eval_df.select(
            is_faulty_copy, *FEATURES, F.explode(model_ids).alias("model_id")
        ),
        models,
    )
    return scored_df.groupBy(
        "model_id", F.rint(F.col("anomaly_score") / SCORE_TOLERANCE).alias("level")
    ).agg(
        F.count_if(is_faulty_copy).alias("n_positive"),
        (F.count_if(~is_faulty_copy) - F.count_if(is_faulty_copy)).alias("n_negative"),
        F.count_if(is_alert & ~is_faulty_copy).alias("n_alerts"),
        F.count_if(is_alert & is_faulty_copy).alias("n_hits"),
    )
