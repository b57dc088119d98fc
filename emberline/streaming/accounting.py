"""Streaming pipeline with a full audit trail: every message is routed to exactly one of three tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.detector.scoring import score
from emberline.detector.store import ModelStore
from emberline.jobs.alerts import with_scoring_metadata
from emberline.session import run_concurrently
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.scratch import stage
from emberline.sources.topic import MESSAGE_ID, TopicSource, decode
from emberline.streaming.detection import live_alert_table, live_score_table
from emberline.streaming.features import carry_recent_readings, compute_span_features
from emberline.streaming.ordering import Span, reject_table, run_in_order


def stream_outcomes(
    spark: SparkSession,
    source: TopicSource,
    model_dir: str,
    root: str,
    progress: str,
    trigger_seconds: float | None = None,
) -> None:
    """Score with the latest model and route messages to ``alerts``, ``readings`` or ``quarantine`` under ``root``."""
    model = ModelStore(spark, model_dir).newest()

    def write_span(span: Span) -> None:
        scored = stage(
            with_scoring_metadata(score(compute_span_features(span), model)).withColumn(
                "model_id", F.lit(model.model_id)
            )
        )
        is_alert = F.col("is_ml_anomaly").eqNullSafe(True)
        run_concurrently(
            spark,
            partial(span.write, _alert_table(spark, root), scored.filter(is_alert)),
            partial(
                span.write,
                live_score_table(spark, f"{root}/readings"),
                scored.filter(~is_alert),
            ),
        )

    quarantine_path = f"{root}/quarantine"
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


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per message with its ``outcome``.

    The outcome is ``alert``, ``ok``, ``first`` (a sensor's first reading) or the rejection reason.
    """
    readings = live_score_table(spark, f"{root}/readings").read()
    alerts = _alert_table(spark, root).read()
    rejected = decode(reject_table(spark, f"{root}/quarantine").read())
    messages = readings.unionByName(alerts, allowMissingColumns=True).unionByName(
        rejected, allowMissingColumns=True
    )
    score_outcome = (
        F.when(F.col("anomaly_score") < 0, "alert")
        .when(F.isnull("anomaly_score"), "first")
        .otherwise("ok")
    )
    detail_columns = ["received_at", "sensor_id", "event_time", "temperature"]
    outcome = F.coalesce("reason", score_outcome).alias("outcome")
    return messages.select(
        *MESSAGE_ID, *detail_columns, outcome, "anomaly_score", "severity"
    )


def _alert_table(spark: SparkSession, root: str) -> ParquetTable:
    table = live_alert_table(spark, f"{root}/alerts")
    return replace(table, schema=f"{table.schema}, received_at timestamp")
