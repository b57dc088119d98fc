"""DuckDB reference queries for :mod:`emberline.plans.evaluation`."""

from emberline.plans.inputs_sql import (
    READING_FEATURES,
    READING_SCORES,
    build_score_ctes,
    severity,
    utc,
)

_FAULTS = f"""
faults AS (
    SELECT DISTINCT fault_id, sensor_id, {utc("started_at")} AS started_at, {utc("ended_at")} AS ended_at
    FROM fault_reports
)"""

_FLAGGED = f"""{_FAULTS},
flagged AS (
    SELECT *, EXISTS (
        FROM faults WHERE faults.sensor_id = scored.sensor_id AND event_time BETWEEN started_at AND ended_at
    ) AS faulty
    FROM scored
)"""

CONTAMINATION_THRESHOLD = f"""
WITH {READING_SCORES}
SELECT model_id, score_offset AS saved_offset, n_scored, threshold,
    (SELECT count(*) FROM scored WHERE raw_score < threshold - 1e-9) AS n_below
FROM models POSITIONAL JOIN (SELECT count(*) AS n_scored, quantile_cont(raw_score, 0.05) AS threshold FROM scored)"""

CONTAMINATION_SWEEP = f"""
WITH {READING_SCORES}, {_FLAGGED},
levels AS (
    SELECT unnest([1, 2, 3, 5, 10]) AS contamination_pct,
        unnest(quantile_cont(raw_score, [0.01, 0.02, 0.03, 0.05, 0.1])) AS threshold
    FROM scored
)
SELECT contamination_pct, threshold, count(reading_id) AS n_alerts, count(*) FILTER (faulty) AS n_hits,
    n_hits / nullif(n_alerts, 0) AS alert_precision,
    n_hits / (SELECT nullif(count(*), 0) FROM flagged WHERE faulty) AS fault_recall
FROM levels LEFT JOIN flagged ON raw_score < threshold - 1e-9 GROUP BY contamination_pct, threshold"""

DETECTOR_EVALUATION = f"""
WITH {READING_FEATURES}, {build_score_ctes("FROM model_params")}, {_FLAGGED},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY round(anomaly_score, 9) DESC)
        + (count(*) OVER (PARTITION BY model_id, round(anomaly_score, 9)) - 1) / 2 AS mid_rank
    FROM flagged
)
SELECT model_id, count(reading_id) AS n_scored, count(*) FILTER (faulty) AS n_faulty,
    count(*) FILTER (is_ml_anomaly) AS n_alerts, count(*) FILTER (is_ml_anomaly AND faulty) AS n_hits,
    n_hits / nullif(n_alerts, 0) AS alert_precision, n_hits / nullif(n_faulty, 0) AS fault_recall,
    (sum(mid_rank) FILTER (faulty) - n_faulty * (n_faulty + 1) / 2) / nullif(n_faulty * (n_scored - n_faulty), 0) AS auc
FROM models LEFT JOIN ranked USING (model_id) GROUP BY model_id"""

FAULT_DETECTION_DELAY = f"""
WITH {READING_SCORES}, {_FAULTS}
SELECT fault_id, faults.sensor_id, started_at, count(reading_id) AS n_scored,
    count(*) FILTER (is_ml_anomaly) AS n_alerts, min(event_time) FILTER (is_ml_anomaly) AS first_alert_at,
    (epoch_us(first_alert_at) - epoch_us(started_at)) / 1e6 AS delay_seconds,
    {severity("min(anomaly_score)")} AS worst_severity
FROM faults LEFT JOIN scored ON faults.sensor_id = scored.sensor_id AND event_time BETWEEN started_at AND ended_at
GROUP BY fault_id, faults.sensor_id, started_at"""

DETECTION_BY_FAULT_KIND = f"""
SELECT fault_kind, count(*) AS n_faults, count(*) FILTER (n_scored > 0) AS n_observed,
    count(*) FILTER (n_alerts > 0) AS n_caught, 100 * n_caught / nullif(n_observed, 0) AS caught_pct,
    avg(delay_seconds) AS avg_delay_seconds
FROM ({FAULT_DETECTION_DELAY})
JOIN (SELECT DISTINCT fault_id, lower(fault_kind) AS fault_kind FROM fault_reports) USING (fault_id)
GROUP BY fault_kind"""
