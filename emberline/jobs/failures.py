"""Jobs that train the failure classifier, evaluate it on a time-based holdout set and score new readings."""

import datetime
import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.detector.evaluation import area_under_roc
from emberline.detector.failures import (
    TREND_FEATURES,
    WARNING_HORIZON,
    FailureModel,
    with_trends,
)
from emberline.functions.times import micros_between
from emberline.operators.readings import filter_valid, with_event_time
from emberline.operators.timeline import with_upcoming_fault
from emberline.session import run_concurrently
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import scratch_scope, stage

log = logging.getLogger(__name__)


class FailurePredictionResult(NamedTuple):
    """Holdout readings with their ``will_fail`` label and predicted ``risk``, plus the ROC AUC."""

    rows: DataFrame
    auc: float | None


def run_failure_prediction(
    readings: DataFrame, faults: DataFrame, cutoff: datetime.datetime, model_folder: str
) -> FailurePredictionResult:
    """Train on readings whose label was known before ``cutoff``, save the model and score from ``cutoff`` onwards."""
    micros_to_cutoff = micros_between("event_time", F.lit(cutoff))
    is_holdout = F.when(micros_to_cutoff <= 0, True).when(
        micros_to_cutoff > WARNING_HORIZON, False
    )
    trends = _build_trend_features(readings).withColumn("held_out", is_holdout)
    labelled = stage(with_upcoming_fault(trends, faults, WARNING_HORIZON, "will_fail"))
    with scratch_scope():
        counts = stage(
            labelled.groupBy("held_out", "will_fail", *TREND_FEATURES).count()
        )
        model = FailureModel.fit(counts.filter(~F.col("held_out")))
        evaluate = partial(_measure_auc, model, counts.filter("held_out"))
        auc, _ = run_concurrently(
            readings.sparkSession, evaluate, partial(model.save, model_folder)
        )
    log.info("Area under the ROC curve from %s on: %s", cutoff, auc)
    return FailurePredictionResult(
        labelled.filter("held_out")
        .withColumn("risk", model.risk())
        .drop("held_out", *TREND_FEATURES),
        auc,
    )


def store_failure_risk(readings: DataFrame, model_folder: str, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with each reading's risk as predicted by a saved classifier and return it."""
    schema = "reading_id bigint, sensor_id string, event_time timestamp, risk double"
    table = ParquetTable(readings.sparkSession, path, schema)
    table.replace(
        _build_trend_features(readings).withColumn(
            "risk", FailureModel.load(model_folder).risk()
        )
    )
    return table.read()


def _build_trend_features(readings: DataFrame) -> DataFrame:
    valid = with_event_time(filter_valid(readings)).select(
        "reading_id", "sensor_id", "event_time", "temperature"
    )
    return (
        with_trends(valid)
        .dropna(subset=["sensor_id", "event_time"])
        .drop("temperature")
    )


def _measure_auc(model: FailureModel, counts: DataFrame) -> float | None:
    positive_count = F.when(F.col("will_fail"), F.col("count")).otherwise(0)
    counts_by_score = counts.groupBy((-model.risk()).alias("level")).agg(
        F.sum(positive_count).alias("n_positive"),
        F.sum(F.col("count") - positive_count).alias("n_negative"),
    )
    return area_under_roc(counts_by_score, n_levels=counts.count()).first().auc
