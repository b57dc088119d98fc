"""DuckDB SQL equivalents of the queries in :mod:`emberline.plans.features`."""

from emberline.plans.inputs_sql import (
    CSV_READINGS,
    DERIVED,
    FEATURES,
    NEWEST_MODEL,
    READING_FEATURES,
    READINGS,
    VALID,
    build_feature_ctes,
)

SENSOR_FEATURES = f"""
WITH {READING_FEATURES} SELECT reading_id, sensor_id, event_time, temperature, {DERIVED} FROM features"""

CSV_FEATURE_JOB = f"""
WITH {CSV_READINGS}, {build_feature_ctes("csv_readings", "temperature")}
SELECT sensor_id, event_time, temperature, {DERIVED} FROM features"""

FEATURE_MATRIX = f"WITH {READING_FEATURES} SELECT reading_id, sensor_id, event_time, {FEATURES} FROM matrix"

INCREMENTAL_FEATURES = f"""
WITH {READING_FEATURES}
SELECT reading_id, sensor_id, event_time, temperature, {DERIVED},
    CASE WHEN is_new THEN 'inserted' WHEN bool_or(is_new) OVER recent THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT *, load_date = (SELECT max(load_date) FROM sensor_readings) AS is_new FROM features)
WINDOW recent AS (PARTITION BY sensor_id ORDER BY event_time NULLS FIRST, reading_id ROWS 2 PRECEDING)"""

TIME_BASED_FEATURES = f"""
WITH {READINGS}
SELECT reading_id, sensor_id, event_time, temperature,
    (temperature - lag(temperature) OVER series) / (nullif(micros - lag(micros) OVER series, 0) / 6e7)
        AS change_per_minute,
    count(*) OVER recent AS n_recent, avg(temperature) OVER recent AS moving_avg_temp,
    max(temperature) OVER recent AS max_recent_temp, min(temperature) OVER recent AS min_recent_temp
FROM (SELECT *, epoch_us(event_time) AS micros FROM readings WHERE {VALID} AND event_time IS NOT NULL)
WINDOW series AS (PARTITION BY sensor_id ORDER BY micros, reading_id),
    recent AS (PARTITION BY sensor_id ORDER BY micros RANGE 900000000 PRECEDING)"""

_STANDARDISED = ", ".join(
    f"""({name} - avg({name}) OVER ())
        / if(stddev_pop({name}) OVER () < 1e-12, 1, stddev_pop({name}) OVER ()) AS z_{name}"""
    for name in FEATURES.split(", ")
)
SCALED_FEATURES = f"WITH {READING_FEATURES} SELECT reading_id, sensor_id, event_time, {_STANDARDISED} FROM matrix"

FEATURE_DRIFT = f"""
WITH {READING_FEATURES},
standardised AS (
    SELECT load_date, unnest(model.features) AS feature,
        (unnest([{FEATURES}]) - unnest(scaler_mean)) / unnest(scaler_scale) AS z
    FROM matrix, ({NEWEST_MODEL}) AS model
)
SELECT load_date, feature, count(*) AS n_rows, avg(z) AS mean_z, stddev_pop(z) AS std_z
FROM standardised GROUP BY ALL"""
