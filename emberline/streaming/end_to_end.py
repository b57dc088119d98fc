"""End-to-end pipeline: ingest the topic, compute features, train the detector and write alerts."""

from pyspark.sql import DataFrame, SparkSession

from emberline.detector.model import DEFAULT_SETTINGS, ForestSettings
from emberline.jobs.alerts import with_scoring_metadata
from emberline.jobs.detection import train_detector
from emberline.operators.features import filter_complete, with_features
from emberline.operators.readings import filter_valid, with_event_date
from emberline.sources.topic import MESSAGE_ID, MESSAGE_ORDER, TopicSource
from emberline.streaming.detection import live_alert_table
from emberline.streaming.features import live_feature_table
from emberline.streaming.ingest import ingest_messages, reading_table


def run_topic_to_alerts(
    spark: SparkSession,
    source: TopicSource,
    root: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Consume all available messages, train a detector on the readings, and return the scored readings.

    Writes ``readings``, ``rejects``, ``features``, ``model``, ``alerts`` and ``progress`` under ``root``.
    Ingestion resumes from its checkpoint and later stages overwrite their output deterministically,
    so the job is safe to rerun after an interruption at any stage.
    """
    ingest_messages(
        spark, source, f"{root}/readings", f"{root}/rejects", f"{root}/progress"
    )
    feature_table = live_feature_table(spark, f"{root}/features")
    valid_readings = filter_valid(reading_table(spark, f"{root}/readings").read())
    feature_table.replace(with_event_date(with_features(valid_readings, MESSAGE_ORDER)))
    scored = with_scoring_metadata(
        train_detector(
            filter_complete(feature_table.read()), f"{root}/model", MESSAGE_ID, settings
        ).scored
    )
    live_alert_table(spark, f"{root}/alerts").replace(scored.filter("is_ml_anomaly"))
    return scored
