"""Streaming anomaly scoring with a fixed model, the model active at arrival time, or daily retraining."""

import datetime
from collections.abc import Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.detector.daily import TRAINING_DAYS, train_daily_models
from emberline.detector.model import DEFAULT_SETTINGS, MODELS_PER_PASS, ForestSettings
from emberline.detector.scoring import score, score_by_model
from emberline.detector.store import ModelStore
from emberline.functions.times import utc_date
from emberline.jobs.alerts import with_scoring_metadata
from emberline.operators.features import FEATURES, FEATURES_SCHEMA, filter_complete
from emberline.operators.readings import with_event_date
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import stage
from emberline.sources.topic import MESSAGE_ID, TopicSource
from emberline.streaming.features import (
    carry_recent_readings,
    compute_span_features,
    recent_readings,
)
from emberline.streaming.ordering import Span, run_in_order

SCORED_SCHEMA = (
    f"msg_partition int, msg_offset bigint, sensor_id string, event_time timestamp, {FEATURES_SCHEMA}, "
    "anomaly_score double, severity string"
)


def live_alert_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of streaming alerts, partitioned by severity and event date."""
    schema = f"{SCORED_SCHEMA}, detection_method string, alert_timestamp timestamp, event_date date"
    return ParquetTable(
        spark, path, schema, key=MESSAGE_ID, partition_by=("severity", "event_date")
    )


def live_score_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of scored readings and their model IDs, partitioned by event date."""
    schema = f"{SCORED_SCHEMA}, received_at timestamp, model_id bigint, event_date date"
    return ParquetTable(
        spark, path, schema, key=MESSAGE_ID, partition_by=("event_date",)
    )


def stream_alerts(
    spark: SparkSession,
    source: TopicSource,
    model_dir: str,
    alert_path: str,
    quarantine_path: str,
    progress: str,
    trigger_seconds: float | None = None,
) -> None:
    """Write alerts using the latest model at startup, and quarantine rejected messages."""
    model = ModelStore(spark, model_dir).newest()

    def write_span(span: Span) -> None:
        alerts = with_scoring_metadata(
            score(filter_complete(compute_span_features(span)), model)
        ).filter("is_ml_anomaly")
        span.write(live_alert_table(spark, alert_path), alerts)

    run_in_order(
        spark,
        source,
        progress,
        write_span,
        trigger_seconds,
        quarantine_path,
        carry=carry_recent_readings,
        keep_unusable=True,
    )


def stream_scores(
    spark: SparkSession,
    source: TopicSource,
    model_dir: str,
    path: str,
    progress: str,
    trigger_seconds: float | None = None,
    rejects: str | None = None,
) -> None:
    """Score each message with the model active at its arrival time. New models are picked up without a restart."""
    store = ModelStore(spark, model_dir)

    def write_span(span: Span) -> None:
        scored = _score_with_active_models(
            span, filter_complete(compute_span_features(span)), store, "received_at"
        )
        span.write(live_score_table(spark, path), scored)

    run_in_order(
        spark,
        source,
        progress,
        write_span,
        trigger_seconds,
        rejects,
        carry=carry_recent_readings,
    )


def stream_scores_with_retraining(
    spark: SparkSession,
    source: TopicSource,
    model_dir: str,
    path: str,
    progress: str,
    trigger_seconds: float | None = None,
    rejects: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
    training_days: int = TRAINING_DAYS,
) -> None:
    """Score the stream, retraining on the preceding days and activating the new model at each new UTC day.

    Readings are processed in event-time order, so a day's first reading guarantees its training data is complete.
    The models and scores therefore do not depend on batch boundaries or restarts. A day with insufficient
    history reuses the previous model; until a model exists, readings are stored without a score.
    """
    store = ModelStore(spark, model_dir)
    table = live_score_table(spark, path)
    training_columns = [*MESSAGE_ID, "event_date", *FEATURES]

    def write_span(span: Span) -> None:
        features = stage(with_event_date(filter_complete(compute_span_features(span))))
        for days in batched(_find_new_days(span), MODELS_PER_PASS):
            table.complete_stopped_merges()
            prior_rows = table.read().filter(F.unix_micros("event_time") < span.start)
            history = prior_rows.select(training_columns).union(
                features.select(training_columns)
            )
            train_daily_models(
                history, "event_date", days, MESSAGE_ID, store, settings, training_days
            )
        span.write(
            table, _score_with_active_models(span, features, store, "event_time")
        )

    run_in_order(
        spark,
        source,
        progress,
        write_span,
        trigger_seconds,
        rejects,
        carry=carry_recent_readings,
    )


def _find_new_days(span: Span) -> list[datetime.date]:
    event_date = utc_date(F.col("event_time"))
    (last_seen_day,) = recent_readings(span).agg(F.max(event_date)).first()
    return sorted(
        day
        for (day,) in span.rows.select(event_date).distinct().collect()
        if day != last_seen_day
    )


def _score_with_active_models(
    span: Span, features: DataFrame, store: ModelStore, time_column: str
) -> DataFrame:
    """Score each row with the model active at its ``time_column`` value.

    Only models active during the span are loaded, and only a few at a time.
    """
    micros = F.unix_micros(time_column)
    min_micros, max_micros = span.rows.agg(F.min(micros), F.max(micros)).first()
    model_batches = [] if min_micros is None else store.in_force(min_micros, max_micros)

    def score_in_passes(remaining: DataFrame) -> Iterator[DataFrame]:
        for models in model_batches:
            model_id_cases = [
                F.when(micros >= model.trained_micros, model.model_id)
                for model in models
            ]
            assigned = remaining.withColumn(
                "model_id", F.coalesce(*model_id_cases).cast("long")
            )
            active_from = models[-1].trained_micros
            if active_from <= min_micros or len(models) < MODELS_PER_PASS:
                yield score_by_model(assigned, models)
                return
            yield stage(score_by_model(assigned.filter(micros >= active_from), models))
            remaining = remaining.filter(micros < active_from)
        yield score(remaining.withColumn("model_id", F.lit(None).cast("long")), None)

    return reduce(DataFrame.unionByName, score_in_passes(features))
