"""DuckDB SQL equivalents of the queries in :mod:`emberline.plans.store`."""

from emberline.plans.inputs_sql import (
    FILES,
    RECORDS,
    STATISTICS,
    VALID,
    round_to_hundredths,
    format_iso_timestamp,
    utc,
)

_LATEST_UPLOADS = f"""
uploads AS (
    SELECT *, folder || '/temperature_data_' || strftime({utc("uploaded_at")}, '%Y%m%d_%H%M%S') || '.json' AS file_path
    FROM upload_batches
),
winners AS (SELECT file_path, last(batch_id ORDER BY uploaded_at, batch_id) AS batch_id FROM uploads GROUP BY ALL)"""

FILE_INVENTORY = rf"""
WITH {FILES}
SELECT file_path, regexp_extract(file_path, '^(.*)/', 1) AS folder, string_split(file_path, '/')[-1] AS file_name,
    size_bytes, modified_at,
    try_strptime(regexp_extract(file_name, '^temperature_data_(\d{{8}}_\d{{6}})\.json$', 1), '%Y%m%d_%H%M%S')
        AS batch_time
FROM files"""

STORAGE_STATS = f"""
WITH {FILES},
ancestry AS (SELECT *, string_split(file_path, '/') AS names, unnest(range(1, len(names)))::INT AS depth FROM files)
SELECT array_to_string(names[:depth], '/') AS folder, depth, count(*) AS n_files,
    sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM ancestry GROUP BY ALL
UNION ALL SELECT '', 0, count(*), coalesce(sum(size_bytes), 0)::BIGINT, max(modified_at) FROM files"""

UNREADABLE_FILES = f"WITH {FILES} SELECT file_path, size_bytes, modified_at FROM files WHERE elements IS NULL"

LANDED_RECORDS_SCAN = f"WITH {RECORDS} FROM records"

HISTORICAL_SUMMARY_JOB = f"""
WITH {RECORDS}
SELECT *,
    printf('%.2f', avg_temp) AS avg_text, printf('%.2f', max_temp) AS max_text, printf('%.2f', min_temp) AS min_text
FROM (
    SELECT count(*) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
        max(modified_at) AS last_modified, count(*) - count(elements) AS n_unreadable
    FROM files
) POSITIONAL JOIN (SELECT {STATISTICS} FROM records)"""

COMPACT_LANDED_FILES = f"""
WITH {RECORDS}
SELECT event_time::DATE AS event_date, count(*) AS n_records, count(DISTINCT file_path) AS n_source_files,
    count(DISTINCT sensor_id) AS n_sensors, count(temperature) AS n_readings, avg(temperature) AS avg_temp
FROM records GROUP BY ALL"""

LOCATION_CLIMATE_SUMMARY = f"""
WITH {RECORDS}
SELECT location, event_time::DATE AS event_date, count(*) AS n_records, count(DISTINCT sensor_id) AS n_sensors,
    {STATISTICS}, avg(humidity) AS avg_humidity, avg(pressure_hpa) AS avg_pressure_hpa
FROM (SELECT * REPLACE (CASE WHEN {VALID} THEN temperature END AS temperature) FROM records) GROUP BY ALL"""

UNLANDED_BATCHES = f"""
WITH {_LATEST_UPLOADS}
SELECT device_records.batch_id, count(*) AS n_records, file_path, winners.batch_id AS displaced_by,
    if(file_path IS NULL, 'not_uploaded', 'displaced') AS reason
FROM device_records LEFT JOIN uploads USING (batch_id) LEFT JOIN winners USING (file_path)
WHERE device_records.batch_id IS DISTINCT FROM winners.batch_id GROUP BY ALL"""

LAND_RECORD_BATCHES = f"""
WITH {_LATEST_UPLOADS}
SELECT file_path, record_id, sensor_id, {round_to_hundredths("temperature_celsius")} AS temperature_celsius,
    {round_to_hundredths("humidity_percent")} AS humidity_percent, {round_to_hundredths("pressure_hpa")} AS pressure_hpa,
    {format_iso_timestamp("measured_at")} AS timestamp_text, location_name AS location, device_status
FROM winners JOIN device_records USING (batch_id)"""

LANDING_FOLDER_UPSERT = f"""
WITH {FILES}, {_LATEST_UPLOADS},
landed AS (
    SELECT file_path, batch_id, count(record_id) AS n_landed
    FROM winners LEFT JOIN device_records USING (batch_id) GROUP BY ALL
)
SELECT file_path, CASE WHEN batch_id IS NULL THEN 'kept' WHEN size_bytes IS NULL THEN 'added' ELSE 'replaced' END
    AS outcome, batch_id, coalesce(n_landed, len(elements)) AS n_records
FROM files FULL JOIN landed USING (file_path)"""

LANDED_HISTORY_REFRESH = f"""
WITH {RECORDS}, outcomes AS ({LANDING_FOLDER_UPSERT})
SELECT file_path, record_pos, record_id, sensor_id, event_time, event_time::DATE AS event_date, temperature, humidity,
    pressure_hpa, location, device_status, outcome
FROM records JOIN outcomes USING (file_path) WHERE outcome = 'kept'
UNION ALL
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY record_id)::INT, record_id, sensor_id,
    timestamp_text::TIMESTAMP, timestamp_text::TIMESTAMP::DATE, temperature_celsius, humidity_percent, pressure_hpa,
    location, device_status, outcome
FROM ({LAND_RECORD_BATCHES}) JOIN outcomes USING (file_path)"""
