"""DuckDB SQL equivalents of :mod:`emberline.plans.streams`, excluding nondeterministic processing timestamps."""

from emberline.plans.inputs_sql import (
    DERIVED,
    FEATURES,
    MESSAGES,
    NEWEST_MODEL,
    RECORDS,
    STATISTICS,
    VALID,
    build_feature_ctes,
    build_score_ctes,
    utc,
)

_LIVE_FEATURES = (
    f"{MESSAGES}, {build_feature_ctes('accepted', 'msg_partition, msg_offset')}"
)

STREAM_INGEST_MESSAGES = (
    f"WITH {MESSAGES} SELECT * EXCLUDE (well_formed) FROM messages WHERE well_formed"
)

STREAM_LATE_READINGS = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, sensor_id, event_time, received_at, temperature, delay_seconds,
    CASE WHEN event_time IS NULL THEN 'no_time' WHEN delay_seconds > 0 THEN 'late' ELSE 'early' END AS reason
FROM delayed WHERE {VALID} AND (abs(delay_seconds) <= 600) IS NOT TRUE"""

STREAM_SENSOR_FEATURES = f"""
WITH {_LIVE_FEATURES} SELECT msg_partition, msg_offset, sensor_id, event_time, temperature, {DERIVED} FROM features"""

STREAM_ALERTS = f"""
WITH {_LIVE_FEATURES}, {build_score_ctes(NEWEST_MODEL)}
SELECT msg_partition, msg_offset, sensor_id, event_time, {FEATURES}, anomaly_score, severity,
    'IsolationForest' AS detection_method
FROM scored WHERE is_ml_anomaly"""

STREAM_MODEL_SWITCH = f"""
WITH {_LIVE_FEATURES}, {build_score_ctes("FROM model_params")},
assigned AS (
    SELECT msg_partition, msg_offset, sensor_id, event_time, received_at, (
        SELECT last(model_id ORDER BY trained_at, model_id) FROM model_params WHERE {utc("trained_at")} <= received_at
    ) AS model_id
    FROM matrix
)
SELECT assigned.*, anomaly_score, severity FROM assigned LEFT JOIN scored USING (msg_partition, msg_offset, model_id)"""

STREAM_SENSOR_STATUS = f"""
WITH {MESSAGES}
SELECT sensor_id, {STATISTICS}, max(event_time) AS last_time,
    last(temperature ORDER BY event_time, msg_partition, msg_offset) AS last_temp
FROM accepted GROUP BY sensor_id"""

STREAM_WINDOW_SUMMARY = f"""
WITH {MESSAGES}
SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, {STATISTICS}
FROM (SELECT DISTINCT sensor_id, event_time, temperature FROM accepted) GROUP BY ALL"""

STREAM_SILENT_SENSORS = f"""
WITH {MESSAGES}
SELECT sensor_id, received_at AS last_heard_at,
    lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT sensor_id, received_at FROM messages WHERE sensor_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM messages)) > received_at + INTERVAL 30 MINUTE"""

STREAM_LANDED_FILES = f"""
WITH {RECORDS}
SELECT sensor_id, count(DISTINCT file_path) AS n_files, {STATISTICS}
FROM records WHERE temperature IS NOT NULL GROUP BY sensor_id"""

STREAM_MESSAGE_LEDGER = f"""
WITH {_LIVE_FEATURES}, {build_score_ctes(NEWEST_MODEL)},
grades AS (SELECT msg_partition, msg_offset, anomaly_score, severity FROM scored)
SELECT msg_partition, msg_offset, received_at, sensor_id, event_time, temperature,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN ({VALID}) IS NOT TRUE THEN 'invalid'
        WHEN event_time IS NULL THEN 'no_time' WHEN delay_seconds > 600 THEN 'late'
        WHEN delay_seconds < -600 THEN 'early' WHEN anomaly_score IS NULL THEN 'first'
        WHEN anomaly_score < 0 THEN 'alert' ELSE 'ok' END AS outcome,
    anomaly_score, severity
FROM delayed LEFT JOIN grades USING (msg_partition, msg_offset)"""
