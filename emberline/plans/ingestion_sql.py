"""DuckDB SQL equivalents of the queries in :mod:`emberline.plans.ingestion`."""

from emberline.plans.inputs_sql import CSV_READINGS, MESSAGES, RECORDS, finite_or_null

CSV_READINGS_SCAN = f"WITH {CSV_READINGS} FROM csv_readings"

DECODE_MESSAGES = f"WITH {MESSAGES} FROM messages"

NORMALIZED_READINGS = f"""
WITH {CSV_READINGS}, {MESSAGES}, {RECORDS}
SELECT 'file' AS origin, * EXCLUDE (file_path, record_pos, record_id) FROM records
UNION ALL SELECT 'csv', sensor_id, event_time, temperature, NULL, NULL, NULL, NULL FROM csv_readings
UNION ALL SELECT 'topic', sensor_id, event_time, temperature, NULL, NULL, NULL, NULL FROM messages WHERE well_formed
UNION ALL SELECT 'device', sensor_id, make_timestamp(epoch_us(measured_at)), {finite_or_null("temperature_celsius")},
    {finite_or_null("humidity_percent")}, {finite_or_null("pressure_hpa")}, location_name, device_status
FROM device_records"""

TOPIC_HEALTH_REPORT = f"""
WITH {MESSAGES},
deliveries AS (SELECT msg_partition, count(*) AS n_deliveries FROM topic_messages GROUP BY ALL)
SELECT msg_partition, n_deliveries, count(*) AS n_messages,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS n_missing_offsets,
    count(*) FILTER (NOT well_formed) AS n_malformed, count(*) FILTER (delay_seconds > 600) AS n_late,
    median(delay_seconds) AS median_delay_seconds
FROM delayed JOIN deliveries USING (msg_partition) GROUP BY msg_partition, n_deliveries"""
