"""Test that streams produce the same tables regardless of micro-batch boundaries and restarts."""

import json
import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberline.detector.model import MODELS_PER_PASS
from emberline.detector.scoring import score
from emberline.detector.store import ModelStore
from emberline.detector.training import fit
from emberline.functions.times import SECOND
from emberline.operators.features import FEATURES
from emberline.plans import streams, streams_sql
from emberline.sources.filesystem import JsonState
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.tables import SCHEMAS, read_table, table_path
from emberline.sources.topic import MESSAGE_ID, TopicSource, spool_by_arrival
from emberline.streaming import (
    accounting,
    detection,
    features,
    ingest,
    landed,
    monitoring,
)
from emberline.streaming.end_to_end import run_topic_to_alerts
from emberline.streaming.ordering import OUT_OF_ORDER, Span, reject_table
from emberline.streaming.runner import MicroBatch
from emberline.streaming.totals import INTERNAL_COLUMNS
from tests.archives import payload, write_threshold_model
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    run_sql,
    stopped_at,
    collect_sorted_tuples,
)


class StreamHarness:
    """An incrementally populated topic directory, with a stream's output, reject and checkpoint paths."""

    def __init__(self, root: Path):
        self.topic = root / "topic"
        self.topic.mkdir()
        self.source = TopicSource(str(self.topic), max_files_per_batch=1)
        self.output, self.rejects, self.progress = (
            str(root / name) for name in ("output", "rejects", "progress")
        )

    def deliver(self, *batches) -> None:
        for batch in batches:
            file_index = len(list(self.topic.iterdir()))
            pq.write_table(batch, self.topic / f"{file_index}.parquet")
            os.utime(self.topic / f"{file_index}.parquet", (file_index, file_index))

    def send(self, *readings) -> None:
        """Write a topic file with one message per ``(sensor_id, minute[, temperature[, partition]])`` tuple."""

        def make_message(
            sensor_id: str, minute: int, temperature: float = 20.0, partition: int = 0
        ) -> tuple:
            return (
                partition,
                minute,
                at(minutes=minute),
                payload(sensor_id, temperature, at(minutes=minute)),
            )

        self.deliver(
            make_arrow_table(
                [make_message(*reading) for reading in readings],
                SCHEMAS["topic_messages"],
            )
        )

    def with_stops(self, archive: str, start, failure_point: tuple) -> None:
        """Process the first batch, inject a failure between a write and its commit, then restart and finish."""
        messages = pq.read_table(table_path(archive, "topic_messages")).sort_by(
            "received_at"
        )
        self.deliver(messages[:450])
        start()
        self.deliver(messages[450:1000], messages[1000:])
        with stopped_at(*failure_point, after=True):
            start()
        start()


@pytest.fixture
def run(tmp_path, few_partitions) -> StreamHarness:
    return StreamHarness(tmp_path)


def assert_table_matches_sql(table: ParquetTable, sql: str, archive: str) -> None:
    expected = run_sql(sql, archive)
    assert_same_rows(table.read()[expected.column_names], expected)


APPEND = (ParquetTable, "append")
MERGE = (ParquetTable, "rewrite")
CARRY = (MicroBatch, "carry_out")
SINGLE_TABLE_STREAMS = {
    "STREAM_LATE_READINGS": (ingest.divert_untimely, ingest.untimely_table, APPEND),
    "STREAM_SENSOR_FEATURES": (
        features.stream_features,
        features.live_feature_table,
        CARRY,
    ),
    "STREAM_SENSOR_STATUS": (monitoring.stream_status, monitoring.status_table, MERGE),
    "STREAM_WINDOW_SUMMARY": (
        monitoring.stream_window_summaries,
        monitoring.window_table,
        (Span, "write"),
    ),
    "STREAM_SILENT_SENSORS": (
        monitoring.stream_silence_notices,
        monitoring.notice_table,
        CARRY,
    ),
}


@pytest.mark.parametrize("result", SINGLE_TABLE_STREAMS)
def test_restarts_do_not_lose_or_duplicate_rows(spark, odd_archive, run, result):
    stream, get_table, failure_point = SINGLE_TABLE_STREAMS[result]
    run.with_stops(
        odd_archive,
        lambda: stream(spark, run.source, run.output, run.progress),
        failure_point,
    )
    assert_table_matches_sql(
        get_table(spark, run.output), getattr(streams_sql, result), odd_archive
    )
    assert reject_table(spark, f"{run.progress}/rejects").read().isEmpty()


def test_redelivered_messages_are_stored_or_rejected_exactly_once(
    spark, odd_archive, run
):
    def start() -> None:
        ingest.ingest_messages(spark, run.source, run.output, run.rejects, run.progress)

    run.with_stops(odd_archive, start, APPEND)
    run.deliver(pq.read_table(table_path(odd_archive, "topic_messages")))
    start()
    readings_table = ingest.reading_table(spark, run.output)
    messages = read_table(spark, odd_archive, "topic_messages")
    assert_table_matches_sql(
        readings_table, streams_sql.STREAM_INGEST_MESSAGES, odd_archive
    )
    expected_rejects = messages.distinct().join(
        readings_table.read(), list(MESSAGE_ID), "anti"
    )
    assert_same_rows(
        ingest.malformed_table(spark, run.rejects).read()[expected_rejects.columns],
        expected_rejects,
    )


def test_status_is_independent_of_delivery_order(spark, odd_archive, run):
    messages = pq.read_table(table_path(odd_archive, "topic_messages")).sort_by(
        "received_at"
    )
    run.deliver(messages[800:], messages[:500], messages[300:])
    monitoring.stream_status(spark, run.source, run.output, run.progress)
    assert_table_matches_sql(
        monitoring.status_table(spark, run.output),
        streams_sql.STREAM_SENSOR_STATUS,
        odd_archive,
    )


def test_waits_for_lagging_partition_without_losing_messages(spark, run, tmp_path):
    run.send(("a", 60, 20.0, 0), ("b", 30, 20.0, 1))
    run.send(("a", 70, 20.0, 0))
    run.send(("a", 80, 20.0, 0), ("b", 40, 390.0, 1))
    # Partition 1 has been idle for over an hour when it delivers one duplicate and one new message.
    run.send(("a", 200, 20.0, 0))
    run.send(("b", 40, 390.0, 1), ("b", 50, 380.0, 1))
    detection.stream_alerts(
        spark,
        run.source,
        write_threshold_model(tmp_path),
        run.output,
        run.rejects,
        run.progress,
    )
    assert collect_sorted_tuples(
        detection.live_alert_table(spark, run.output).read(),
        "msg_offset",
        "temperature",
    ) == [(40, 390.0)]
    rejected = collect_sorted_tuples(
        reject_table(spark, run.rejects).read(), "payload", "reason"
    )
    assert rejected == [(payload("b", 380.0, at(minutes=50)), OUT_OF_ORDER)]
    partition_dirs = {
        str(path.parent.relative_to(run.output))
        for path in Path(run.output).rglob("*.parquet")
    }
    assert partition_dirs == {"severity=HIGH/event_date=2025-04-01"}


@pytest.mark.parametrize(
    "stream", [monitoring.stream_window_summaries, monitoring.stream_silence_notices]
)
def test_late_message_is_rejected_as_out_of_order(spark, run, stream):
    run.send(("a", 100))
    run.send(("a", 0))
    stream(spark, run.source, run.output, run.progress, rejects=run.rejects)
    assert collect_sorted_tuples(
        reject_table(spark, run.rejects).read(), "msg_offset", "reason"
    ) == [(0, OUT_OF_ORDER)]


def test_waits_for_configured_partition_that_starts_late(spark, run, tmp_path):
    run.send(("a", 0, 20.0, 0), ("a", 900, 20.0, 0))
    run.send(("a", 5, 390.0, 1), ("a", 6, 400.0, 1), ("a", 800, 20.0, 1))
    run.send(("a", 7, 20.0, 1))
    source = replace(run.source, partitions=(0, 1))
    accounting.stream_outcomes(
        spark, source, write_threshold_model(tmp_path), run.output, run.progress
    )
    outcomes = dict(
        collect_sorted_tuples(
            accounting.read_outcomes(spark, run.output), "msg_offset", "outcome"
        )
    )
    assert outcomes == {
        0: "first",
        5: "alert",
        6: "invalid",
        7: OUT_OF_ORDER,
        800: "ok",
        900: "ok",
    }


def test_ingests_files_regardless_of_age(spark, run):
    for offset, age_days in [(1, 0), (2, 8), (3, 4000)]:
        run.send(("a", offset))
        os.utime(
            run.topic / f"{offset - 1}.parquet", (0, time.time() - age_days * 86_400)
        )
        ingest.ingest_messages(spark, run.source, run.output, run.rejects, run.progress)
    assert collect_sorted_tuples(
        ingest.reading_table(spark, run.output).read(), "msg_offset"
    ) == [(1,), (2,), (3,)]


def test_resumed_stream_preserves_existing_alerts(spark, run, tmp_path):
    def start(trigger_seconds: float | None = None) -> None:
        detection.stream_alerts(
            spark,
            run.source,
            model_dir,
            run.output,
            run.rejects,
            run.progress,
            trigger_seconds,
        )

    def read_alerts() -> list[tuple]:
        stored_alerts = detection.live_alert_table(spark, run.output).read()
        return collect_sorted_tuples(
            stored_alerts, "msg_offset", "temp_change", "alert_timestamp"
        )

    model_dir = write_threshold_model(tmp_path)
    run.send(("a", 0), ("a", 2, 390.0))
    start()
    ((_, _, raised_at),) = read_alerts()
    run.send(("a", 3))
    with stopped_at(Span, "write", after=True):
        start(trigger_seconds=0.1)
    assert read_alerts() == [(2, 370.0, raised_at)]
    run.send(("a", 1, 30.0), ("a", 90))
    start()
    assert read_alerts() == [(2, 360.0, raised_at)]


def test_replay_ignores_file_mtimes_and_is_resumable(spark, odd_archive, run, tmp_path):
    source = spool_by_arrival(
        read_table(spark, odd_archive, "topic_messages"),
        str(tmp_path / "spool"),
        min_ranges=3,
    )
    for age, path in enumerate(sorted((tmp_path / "spool").rglob("*.parquet"))):
        os.utime(path, (0, time.time() - 10**7 * age))
    with stopped_at(Span, "write", call=2, after=True):
        features.stream_features(spark, source, run.output, run.progress)
    features.stream_features(spark, source, run.output, run.progress)
    assert_table_matches_sql(
        features.live_feature_table(spark, run.output),
        streams_sql.STREAM_SENSOR_FEATURES,
        odd_archive,
    )


def test_partial_state_write_preserves_previous_value(spark, tmp_path):
    state = JsonState(spark, str(tmp_path))
    state.write("first")
    (tmp_path / "0.json").write_text('[2, "sec')
    assert state.read() == "first"


def test_status_batch_rewrites_only_changed_buckets(spark, run):
    def list_output_files() -> set[Path]:
        return set(Path(run.output).rglob("*.parquet"))

    run.send(*((f"sensor-{i}", i) for i in range(40)))
    monitoring.stream_status(spark, run.source, run.output, run.progress, n_buckets=5)
    files_before = list_output_files()
    run.send(("sensor-7", 50, 30.0))
    monitoring.stream_status(spark, run.source, run.output, run.progress)
    assert [
        len({path.parent for path in paths})
        for paths in (list_output_files(), list_output_files() ^ files_before)
    ] == [5, 1]
    status = monitoring.status_table(spark, run.output).read()
    assert status.count() == 40
    assert collect_sorted_tuples(
        status.where("n_readings > 1"), "sensor_id", "avg_temp"
    ) == [("sensor-7", 25.0)]


def test_alerts_and_quarantine_survive_restarts(spark, odd_archive, run):
    def start() -> None:
        detection.stream_alerts(
            spark, run.source, odd_archive, run.output, run.rejects, run.progress
        )

    run.with_stops(odd_archive, start, CARRY)
    assert_table_matches_sql(
        detection.live_alert_table(spark, run.output),
        streams_sql.STREAM_ALERTS,
        odd_archive,
    )
    rejects_sql = f"""SELECT DISTINCT * FROM topic_messages
        ANTI JOIN ({streams_sql.STREAM_SENSOR_FEATURES}) USING (msg_partition, msg_offset)"""
    assert_table_matches_sql(reject_table(spark, run.rejects), rejects_sql, odd_archive)


def test_model_switches_survive_restarts(spark, odd_archive, run):
    def start() -> None:
        detection.stream_scores(
            spark, run.source, odd_archive, run.output, run.progress
        )

    run.with_stops(odd_archive, start, CARRY)
    assert_table_matches_sql(
        detection.live_score_table(spark, run.output),
        streams_sql.STREAM_MODEL_SWITCH,
        odd_archive,
    )


def test_scores_span_exceeding_models_per_pass(spark, run, tmp_path):
    model = ModelStore(spark, write_threshold_model(tmp_path)).newest()
    store = ModelStore(spark, f"{tmp_path}/many")
    minutes = range(2, 2 + 2 * MODELS_PER_PASS)
    store.save(
        [
            replace(
                model,
                model_id=n,
                trained_micros=int(at(minutes=n).timestamp()) * SECOND,
            )
            for n in minutes
        ]
    )
    run.send(*(("a", minute) for minute in range(minutes.stop)))
    detection.stream_scores(spark, run.source, store.folder, run.output, run.progress)
    scores = collect_sorted_tuples(
        detection.live_score_table(spark, run.output).read(),
        "msg_offset",
        "model_id",
        "severity",
    )
    assert scores == [(1, None, None), *((minute, minute, "OK") for minute in minutes)]


def test_online_retraining_matches_batch_fit_on_prior_days(
    spark, odd_archive, run, tmp_path
):
    def start() -> None:
        detection.stream_scores_with_retraining(
            spark, run.source, f"{tmp_path}/models", run.output, run.progress
        )

    run.with_stops(odd_archive, start, CARRY)
    scores = detection.live_score_table(spark, run.output).read()
    uninterrupted = streams.stream_online_retraining(spark, odd_archive)
    assert_same_rows(scores[uninterrupted.columns], uninterrupted)
    last_day = scores.where(F.col("event_time") >= at(days=3))
    model = fit(
        scores.where(F.col("event_time") < at(days=3)), MESSAGE_ID, FEATURES
    ).model
    assert not last_day.isEmpty()
    assert_same_rows(last_day, score(last_day, model)[scores.columns])


def test_silence_notice_is_written_immediately_and_closed_when_sensor_resumes(
    spark, run
):
    def run_and_collect_notices() -> list[tuple]:
        monitoring.stream_silence_notices(spark, run.source, run.output, run.progress)
        return collect_sorted_tuples(
            monitoring.notice_table(spark, run.output).read().drop("resumed_date")
        )

    run.send(("quiet", 0), ("other", 20), ("other", 40))
    assert run_and_collect_notices() == [("quiet", at(), None)]
    run.send(("quiet", 50))
    assert run_and_collect_notices() == [("quiet", at(), at(minutes=50))]


def test_continuous_stream_writes_output_while_running(spark, run):
    run.send(("a", 0), ("a", 1), ("a", 90))
    with stopped_at(Span, "write", after=True):
        features.stream_features(
            spark, run.source, run.output, run.progress, trigger_seconds=0.1
        )
    stored_features = features.live_feature_table(spark, run.output).read()
    assert collect_sorted_tuples(stored_features, "msg_offset", "prev_temp") == [
        (0, None),
        (1, 20.0),
    ]


def test_each_landed_file_is_counted_once(spark, run):
    def start() -> None:
        landed.stream_store_summary(
            spark, str(run.topic), run.output, run.rejects, run.progress
        )

    (run.topic / "first.json").write_text(
        json.dumps([{"sensor_id": "a", "temperature": 20}] * 2)
    )
    start()
    (run.topic / "site").mkdir()
    (run.topic / "site" / "second.json").write_text(
        json.dumps([{"sensor_id": "a", "temperature_celsius": 50}])
    )
    (run.topic / "site" / "upload.log").write_text("started")
    with stopped_at(*MERGE, after=True):
        start()
    start()
    summary = landed.file_summary_table(spark, run.output).read()
    assert collect_sorted_tuples(summary.drop(*INTERNAL_COLUMNS)) == [
        ("a", 2, 3, 30.0, 50.0, 20.0)
    ]
    assert collect_sorted_tuples(spark.read.parquet(run.rejects)) == [
        ("site/upload.log",)
    ]


def test_pipeline_recovers_from_failure_in_any_stage(spark, odd_archive, tmp_path):
    source = TopicSource(table_path(odd_archive, "topic_messages"))
    root = str(tmp_path)
    for failure_point in [APPEND, (ParquetTable, "replace"), (ModelStore, "save")]:
        with stopped_at(*failure_point, after=True):
            run_topic_to_alerts(spark, source, root)
    scores = run_topic_to_alerts(spark, source, root)
    uninterrupted = streams.topic_to_alerts_job(spark, odd_archive)
    assert_same_rows(scores[uninterrupted.columns], uninterrupted, tolerance=0)
    stored_alerts = detection.live_alert_table(spark, f"{root}/alerts").read()
    assert_same_rows(
        stored_alerts, scores.where("severity <> 'OK'")[stored_alerts.columns]
    )
    assert ModelStore(spark, f"{root}/model").params.read().count() == 1


def test_pipeline_alerts_on_highest_temperatures(spark, medium_archive):
    scores = streams.topic_to_alerts_job(spark, medium_archive).toPandas()
    assert scores.anomaly_score.quantile(0.05) == pytest.approx(0, abs=1e-12)
    assert (
        scores.nlargest(len(scores) // 200, "temperature").severity != "OK"
    ).mean() >= 0.9
