"""DuckDB SQL equivalents of the queries in :mod:`emberline.plans.readings`."""

from emberline.plans.inputs_sql import MESSAGES, READINGS, STATISTICS, VALID

VALID_READINGS = f"WITH {READINGS} SELECT reading_id, sensor_id, event_time, temperature FROM readings WHERE {VALID}"

REJECTED_READINGS = f"""
SELECT *, CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'missing'
    WHEN temperature <= 0 THEN 'too_low' ELSE 'too_high' END AS reason
FROM sensor_readings WHERE ({VALID}) IS NOT TRUE"""

DEDUPLICATE_READINGS = """
SELECT *, count(*) OVER copies AS n_copies FROM sensor_readings
WINDOW copies AS (PARTITION BY sensor_id, temperature, timestamp_text)
QUALIFY row_number() OVER (copies ORDER BY load_date, reading_id) = 1"""

READING_QUALITY_REPORT = f"""
WITH {READINGS}
SELECT sensor_id, count(*) AS n_rows,
    count(*) FILTER (temperature IS NULL OR isnan(temperature)) AS n_missing,
    count(*) FILTER (temperature <= 0) AS n_too_low,
    count(*) FILTER (temperature >= 400 AND NOT isnan(temperature)) AS n_too_high,
    count(*) FILTER ({VALID}) AS n_valid, count(*) - count(event_time) AS n_bad_time,
    count(*) - count(DISTINCT (temperature, timestamp_text)) AS n_resent, 100 * n_valid / n_rows AS valid_pct
FROM readings GROUP BY sensor_id"""

TEMPERATURE_SUMMARY = f"""
SELECT {STATISTICS},
    printf('%.2f', avg_temp) AS avg_text, printf('%.2f', max_temp) AS max_text, printf('%.2f', min_temp) AS min_text
FROM sensor_readings WHERE {VALID}"""

TEMPERATURE_SUMMARY_BY_SENSOR = f"""
WITH {READINGS}
SELECT sensor_id, {STATISTICS}, min(event_time) AS first_time, max(event_time) AS last_time
FROM readings WHERE {VALID} GROUP BY sensor_id"""

HOURLY_TEMPERATURE_HISTORY = f"""
WITH {READINGS}
SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, {STATISTICS}
FROM readings WHERE {VALID} AND event_time IS NOT NULL GROUP BY ALL"""

REPORTING_GAPS = f"""
WITH {READINGS},
neighbours AS (
    SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start,
        event_time AS gap_end
    FROM readings WHERE {VALID} AND sensor_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM neighbours WHERE gap_seconds > 1800"""

STUCK_PROBES = f"""
WITH {READINGS},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id)
        - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY event_time, reading_id) AS island
    FROM readings WHERE {VALID} AND event_time IS NOT NULL
)
SELECT sensor_id, min(event_time) AS started_at, max(event_time) AS ended_at, temperature,
    count(DISTINCT event_time) AS n_times
FROM islands GROUP BY sensor_id, temperature, island HAVING n_times >= 5"""

READING_HISTORY_MERGE = f"""
WITH {READINGS}, {MESSAGES},
history AS (
    SELECT sensor_id, event_time, arg_max(temperature, reading_id) AS stored FROM readings WHERE {VALID} GROUP BY ALL
),
changes AS (
    SELECT sensor_id, event_time, last(temperature ORDER BY received_at, msg_partition, msg_offset) AS sent
    FROM messages WHERE {VALID} GROUP BY ALL
),
both_sides AS (FROM history FULL JOIN changes USING (sensor_id, event_time))
SELECT sensor_id, event_time, coalesce(sent, stored) AS temperature, stored AS old_temperature,
    CASE WHEN stored IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'kept'
        WHEN sent = stored THEN 'confirmed' ELSE 'updated' END AS outcome
FROM both_sides WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL"""

CLIPPED_SENSOR_BASELINES = f"""
WITH RECURSIVE passes AS (
    SELECT sensor_id, count(*) AS n_readings, 0 AS n_rounds, list(temperature) AS kept
    FROM sensor_readings WHERE {VALID} GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, n_readings, n_rounds + 1, [value FOR value IN kept IF abs(value - mean) <= reach] AS near
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-9 AS reach FROM passes)
    WHERE len(near) < len(kept)
)
SELECT sensor_id, n_readings, len(kept) AS n_kept, n_rounds,
    list_avg(kept) AS baseline_mean, list_stddev_pop(kept) AS baseline_std
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY sensor_id)"""

RESAMPLED_TEMPERATURES = f"""
WITH {READINGS},
points AS (
    SELECT sensor_id, event_time AS t1, avg(temperature) AS v1 FROM readings
    WHERE {VALID} AND sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT *, lag(t1) OVER series AS t0, lag(v1) OVER series AS v0, epoch_us(t1) - epoch_us(lag(t1) OVER series) AS span
    FROM points WINDOW series AS (PARTITION BY sensor_id ORDER BY t1) QUALIFY span <= 1800e6
),
grid AS (SELECT *, unnest(range(date_trunc('minute', t0), t1, INTERVAL 1 MINUTE)) AS t FROM pairs)
SELECT sensor_id, t AS grid_time, v0 + (v1 - v0) * (epoch_us(t) - epoch_us(t0)) / span AS temperature,
    span / 1e6 AS span_seconds
FROM grid WHERE t > t0
UNION ALL SELECT sensor_id, t1, v1, 0 FROM points WHERE t1 = date_trunc('minute', t1)"""

HISTORY_RETENTION_JOB = f"""
WITH {READINGS},
tiers AS (
    SELECT *, CASE WHEN {VALID} THEN temperature END AS valid,
        CASE WHEN load_date >= (SELECT max(load_date) FROM readings) - 6 THEN 'recent' WHEN EXISTS (
            FROM fault_reports WHERE fault_reports.sensor_id = readings.sensor_id
                AND epoch_us(started_at) - 1800000000 <= epoch_us(event_time)
                AND (ended_at IS NULL OR epoch_us(event_time) <= epoch_us(ended_at))
        ) THEN 'held' ELSE 'summary' END AS tier
    FROM readings
)
SELECT tier, NULL::BIGINT AS reading_id, sensor_id, date_trunc('hour', event_time) AS event_time,
    NULL::DOUBLE AS temperature, count(*) AS n_rows, count(valid) AS n_valid, avg(valid) AS avg_temp,
    max(valid) AS max_temp, min(valid) AS min_temp
FROM tiers WHERE tier = 'summary' GROUP BY ALL
UNION ALL
SELECT tier, reading_id, sensor_id, event_time, temperature, 1, NULL, NULL, NULL, NULL
FROM tiers WHERE tier <> 'summary'"""
