"""Train one detector per day on a rolling window of the preceding days."""

import datetime
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.detector.model import ForestSettings, Model
from emberline.detector.scoring import score_by_model
from emberline.detector.store import ModelStore
from emberline.detector.training import calibrate_thresholds, fit_models
from emberline.functions.times import DAY
from emberline.operators.features import FEATURES
from emberline.sources.scratch import scratch_scope, stage

TRAINING_DAYS = 7


class DailyModels(NamedTuple):
    """Fitted models and their training row counts, keyed by model ID."""

    models: list[Model]
    n_train: dict[int, int]


def daily_model_id(date_col: Column | str) -> Column:
    """Return a date's model ID as days since 1970-01-01, so retraining overwrites the same version."""
    return F.unix_date(date_col).cast("long")


def train_daily_models(
    features_df: DataFrame,
    date_col: str,
    model_dates: Sequence[datetime.date],
    id_cols: Sequence[str],
    store: ModelStore,
    settings: ForestSettings,
    training_days: int = TRAINING_DAYS,
) -> DailyModels:
    """Train and save models for a small batch of ``model_dates``, each effective from midnight on its date.

    Each row is training data for the models of the ``training_days`` days after its ``date_col``. All models
    share the same scans, and the rows are never shuffled. Dates with fewer than ``settings.max_samples``
    training rows are skipped.
    """
    recent_df = features_df.filter(
        F.col(date_col).between(
            F.date_sub(F.lit(min(model_dates)), training_days), F.lit(max(model_dates))
        )
    )
    exploded_df = recent_df.withColumn(
        "_lead", F.explode(F.sequence(F.lit(1), F.lit(training_days)))
    )
    exploded_df = exploded_df.withColumn(
        "_served", F.date_add(date_col, "_lead")
    ).filter(F.col("_served").isin(*model_dates))
    training_df = exploded_df.select(
        daily_model_id("_served").alias("model_id"), *id_cols, *FEATURES
    )
    row_counts_by_model = fit_models(training_df, id_cols, FEATURES, settings)
    models = [
        model
        for model, n_rows in row_counts_by_model.items()
        if n_rows >= settings.max_samples
    ]
    n_train = {model.model_id: row_counts_by_model[model] for model in models}
    if not models:
        return DailyModels([], {})
    with scratch_scope():
        models = calibrate_thresholds(
            models,
            stage(score_by_model(training_df, models).select("model_id", "raw_score")),
            settings,
        )
    models = [replace(model, trained_micros=model.model_id * DAY) for model in models]
    store.save(models)
    return DailyModels(models, n_train)
