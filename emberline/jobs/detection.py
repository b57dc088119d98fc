"""Jobs that train and save anomaly detectors."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emberline.detector.daily import (
    TRAINING_DAYS,
    DailyModels,
    daily_model_id,
    train_daily_models,
)
from emberline.detector.inspection import NODE_SCHEMA, model_to_nodes_df
from emberline.detector.model import DEFAULT_SETTINGS, MODELS_PER_PASS, ForestSettings
from emberline.detector.scoring import lookup_by_model_id, score, score_by_model
from emberline.detector.store import ModelStore
from emberline.detector.training import Fit, fit_without_anomalies, fit_model
from emberline.jobs.alerts import alert_table, with_scoring_metadata
from emberline.jobs.features import load_feature_matrix
from emberline.operators.alerts import get_top_alerts
from emberline.operators.features import FEATURES
from emberline.operators.readings import get_key_columns
from emberline.session import run_concurrently
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import (
    scratch_path,
    scratch_scope,
    stage_partitioned,
    stage_with_counts,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetectionRun:
    """Results of a detection run. ``scored`` holds all usable rows and ``worst`` the lowest-scoring alerts."""

    scored: DataFrame
    n_loaded: int
    n_usable: int
    n_anomalies: int
    anomaly_pct: float | None
    n_new_alerts: int
    worst: list[Row]


def run_detection_job(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    alert_path: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DetectionRun:
    """Train a detector on a directory of feature CSVs, save it, score the rows and append the new alerts."""
    matrix = load_feature_matrix(spark, feature_folder)
    scored = with_scoring_metadata(
        train_detector(
            matrix.rows, model_folder, settings=settings, n_rows=matrix.n_usable
        ).scored
    )
    table = alert_table(spark, alert_path, get_key_columns(scored))
    log_columns = [
        "alert_rank",
        "sensor_id",
        "temperature",
        "anomaly_score",
        "severity",
        "alert_timestamp",
    ]
    with scratch_scope():
        flagged = table.flag_new(scored.filter("is_ml_anomaly"))
        alerts, (n_anomalies, n_new_alerts) = stage_with_counts(
            flagged, F.col("is_new")
        )
        append_actions = (
            [partial(table.append, alerts.filter("is_new"))] if n_new_alerts else []
        )
        top_alerts, *_ = run_concurrently(
            spark, get_top_alerts(alerts).select(log_columns).collect, *append_actions
        )
    log.info("%d new alerts in %s", n_new_alerts, alert_path)
    anomaly_pct = 100 * n_anomalies / matrix.n_usable if matrix.n_usable else None
    log.info(
        "%d of %d usable rows are anomalous (%.1f%%)",
        n_anomalies,
        matrix.n_usable,
        anomaly_pct or 0,
    )
    for alert in top_alerts:
        log.info("%2d. sensor %r at %.2f degrees: score %.4f, %s, raised %s", *alert)
    return DetectionRun(
        scored,
        matrix.n_loaded,
        matrix.n_usable,
        n_anomalies,
        anomaly_pct,
        n_new_alerts,
        top_alerts,
    )


def train_detector(
    features: DataFrame,
    model_folder: str,
    key_columns: Sequence[str] = (),
    settings: ForestSettings = DEFAULT_SETTINGS,
    n_fits: int = 1,
    n_rows: int | None = None,
) -> Fit:
    """Train a detector on a materialised feature matrix and save it as the latest model in ``model_folder``.

    When ``n_fits`` > 1, each fit excludes the anomalies found by the previous one. ``key_columns`` defaults
    to the readings' key. ``n_rows``, if given, must be exact.
    """
    result = fit_without_anomalies(
        features,
        key_columns or get_key_columns(features),
        FEATURES,
        n_fits,
        settings,
        n_rows,
    )
    if result.model is None:
        log.warning("No usable rows, so no model was saved in %s", model_folder)
        return result
    return Fit(
        ModelStore(features.sparkSession, model_folder).put_in_force(result.model),
        result.scored,
    )


def score_with_saved_model(features: DataFrame, model_folder: str) -> DataFrame:
    """Score a feature matrix with the latest model in ``model_folder``, using only the saved artifacts."""
    return score(features, ModelStore(features.sparkSession, model_folder).newest())


def retrain_daily(
    features: DataFrame,
    model_folder: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """For each load date, train a model on the preceding days, save it and score that date's rows.

    ``n_train`` is the model's training row count. Dates with too few training rows are omitted. Features are
    staged by load date, so each batch reads only the partitions it needs, writes its scores and releases its models.
    """
    spark = features.sparkSession
    store = ModelStore(features.sparkSession, model_folder)

    def score_batch(df: DataFrame, daily_models: DailyModels) -> DataFrame:
        assigned = df.withColumn("model_id", daily_model_id("load_date"))
        scorable = assigned.withColumn(
            "n_train", lookup_by_model_id(daily_models.n_train).cast("long")
        ).dropna(subset="n_train")
        return score_by_model(scorable, daily_models.models)

    scores = ParquetTable(
        spark,
        scratch_path(spark, "grades"),
        score_batch(features, DailyModels([], {})).schema.toDDL(),
    )
    with scratch_scope():
        by_date = stage_partitioned(features, "load_date")
        load_dates = sorted(
            day for (day,) in by_date.select("load_date").distinct().collect()
        )
        for batch_dates in batched(load_dates, MODELS_PER_PASS):
            daily_models = train_daily_models(
                by_date,
                "load_date",
                batch_dates,
                ["reading_id"],
                store,
                settings,
                training_days,
            )
            score_batch(
                by_date.filter(F.col("load_date").isin(*batch_dates)), daily_models
            ).write.mode("append").parquet(scores.path)
    return scores.read()


def store_forest_nodes(
    features: DataFrame, path: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a forest on a materialised feature matrix, overwrite the table at ``path`` with its nodes and return it."""
    table = ParquetTable(features.sparkSession, path, NODE_SCHEMA)
    if model := fit_model(features, ["reading_id"], FEATURES, settings):
        table.replace(model_to_nodes_df(features.sparkSession, model))
    return table.read()
