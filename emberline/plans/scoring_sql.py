"""DuckDB SQL equivalents of the queries in :mod:`emberline.plans.scoring`, without nondeterministic run timestamps."""

from emberline.plans.inputs_sql import (
    FEATURES,
    NEWEST_FIRST,
    NEWEST_MODEL,
    READING_FEATURES,
    READING_SCORES,
    READINGS,
    RECORDS,
    VALID,
    build_feature_ctes,
    build_score_ctes,
    severity,
    utc,
)

_WORST_SCORE_AGGS = f"min(anomaly_score) AS min_score, {severity('min(anomaly_score)')} AS worst_severity"

SAVED_MODEL_SCORES = f"""
WITH {READING_SCORES}
SELECT reading_id, sensor_id, event_time, temperature, raw_score, anomaly_score, ml_prediction, is_ml_anomaly, severity
FROM scored"""

ALERTS_PARTITIONED = f"""
WITH {READING_SCORES}
SELECT reading_id, sensor_id, event_time, {FEATURES}, ml_prediction, anomaly_score, is_ml_anomaly, severity,
    'IsolationForest' AS detection_method
FROM scored WHERE is_ml_anomaly"""

DAILY_ALERT_RUNS = f"""
WITH {READINGS},
runs AS (SELECT DISTINCT load_date AS run_date FROM sensor_readings),
matrix AS (
    SELECT *, temperature - lag(temperature) OVER series AS temp_change,
        avg(temperature) OVER recent AS moving_avg_temp,
        max(temperature) OVER recent AS max_recent_temp, min(temperature) OVER recent AS min_recent_temp
    FROM readings JOIN runs ON load_date <= run_date WHERE {VALID}
    WINDOW series AS (PARTITION BY run_date, sensor_id ORDER BY event_time NULLS FIRST, reading_id),
        recent AS (series ROWS 2 PRECEDING)
    QUALIFY load_date = run_date AND temp_change IS NOT NULL
),
{build_score_ctes(NEWEST_MODEL)}
SELECT reading_id, run_date, sensor_id, event_time, temperature, temp_change, anomaly_score, severity
FROM scored WHERE is_ml_anomaly"""

ALERTS_RESCORE_MERGE = f"""
WITH {READING_FEATURES}, {build_score_ctes(f"{NEWEST_FIRST} LIMIT 2")},
aged AS (SELECT *, model_id = (SELECT model_id FROM ({NEWEST_MODEL})) AS is_new FROM scored),
graded AS (
    SELECT reading_id, sensor_id, event_time, coalesce(max(severity) FILTER (NOT is_new), 'OK') AS old_severity,
        max(severity) FILTER (is_new) AS new_severity, max(anomaly_score) FILTER (is_new) AS new_score
    FROM aged GROUP BY ALL
)
SELECT *, CASE WHEN old_severity = 'OK' THEN 'raised' WHEN new_severity = 'OK' THEN 'cleared'
    WHEN old_severity = new_severity THEN 'confirmed' ELSE 'regraded' END AS outcome
FROM graded WHERE old_severity <> 'OK' OR new_severity <> 'OK'"""

TOP_ANOMALIES = f"""
WITH {READING_SCORES}
SELECT (row_number() OVER (ORDER BY round(anomaly_score, 9), reading_id))::INT AS alert_rank,
    reading_id, sensor_id, event_time, temperature, anomaly_score, severity
FROM scored WHERE is_ml_anomaly QUALIFY alert_rank <= 50"""

ANOMALY_RATE = f"""
WITH {READING_SCORES}
SELECT (SELECT count(*) FROM sensor_readings) AS n_loaded,
    (SELECT count(*) FROM sensor_readings WHERE {VALID}) AS n_valid,
    count(*) AS n_scored, count(*) FILTER (is_ml_anomaly) AS n_anomalies, count(*) FILTER (severity = 'HIGH') AS n_high,
    count(*) FILTER (severity = 'MEDIUM') AS n_medium, count(*) FILTER (severity = 'LOW') AS n_low,
    100 * n_anomalies / nullif(n_scored, 0) AS anomaly_pct
FROM scored"""

ANOMALY_RATE_BY_SENSOR_DAY = f"""
WITH {READING_SCORES}
SELECT sensor_id, event_time::DATE AS event_date, count(*) AS n_scored, count(*) FILTER (is_ml_anomaly) AS n_anomalies,
    count(*) FILTER (severity = 'HIGH') AS n_high, 100 * n_anomalies / n_scored AS anomaly_pct, {_WORST_SCORE_AGGS}
FROM scored GROUP BY sensor_id, event_date"""

ALERT_EPISODES = f"""
WITH {READING_SCORES},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id)
        - row_number() OVER (PARTITION BY sensor_id, is_ml_anomaly ORDER BY event_time, reading_id) AS island
    FROM scored WHERE event_time IS NOT NULL
)
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, sensor_id, min(event_time) AS started_at,
    max(event_time) AS ended_at, count(*) AS n_alerts, max(temperature) AS max_temp, {_WORST_SCORE_AGGS}
FROM islands WHERE is_ml_anomaly GROUP BY sensor_id, island"""

ALERTS_WITH_DEVICE_CONTEXT = f"""
WITH {READING_SCORES},
devices AS (SELECT * REPLACE ({utc("measured_at")} AS measured_at) FROM device_records)
SELECT reading_id, alert.sensor_id, event_time, severity,
    measured_at, location_name, device_status, humidity_percent, pressure_hpa
FROM (FROM scored WHERE is_ml_anomaly) AS alert
LEFT JOIN devices ON devices.sensor_id = alert.sensor_id AND measured_at <= event_time
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY measured_at DESC, batch_id DESC, record_id DESC) = 1"""

_MEAN_SUBSTITUTED_FEATURES = ", ".join(
    f"if(feature = '{name}', mean, {name}) AS {name}" for name in FEATURES.split(", ")
)
ALERT_EXPLANATIONS = f"""
WITH views AS MATERIALIZED (
    WITH {READING_SCORES}
    SELECT reading_id, {FEATURES}, raw_score AS own_score, unnest(models.features) AS feature,
        unnest([{FEATURES}]) AS feature_value, unnest(scaler_mean) AS mean, unnest(scaler_scale) AS scale
    FROM scored JOIN models USING (model_id) WHERE is_ml_anomaly
),
matrix AS (SELECT * REPLACE ({_MEAN_SUBSTITUTED_FEATURES}) FROM views),
{build_score_ctes(NEWEST_MODEL)}
SELECT reading_id, feature, feature_value, (feature_value - mean) / scale AS z_value,
    own_score AS raw_score, scored.raw_score AS raw_score_without
FROM scored"""

LATEST_SENSOR_STATE = f"""
WITH {READING_SCORES}
SELECT sensor_id, reading_id, event_time, {FEATURES}, anomaly_score, severity
FROM features LEFT JOIN (SELECT reading_id, anomaly_score, severity FROM scored) USING (reading_id)
WHERE event_time::DATE <= load_date
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, reading_id DESC) = 1"""

LANDED_HISTORY_ALERTS = f"""
WITH {RECORDS}, {build_feature_ctes("records", "file_path, record_pos")}, {build_score_ctes(NEWEST_MODEL)}
SELECT file_path, record_pos, sensor_id, event_time, temperature, location, anomaly_score, severity
FROM scored WHERE is_ml_anomaly"""
