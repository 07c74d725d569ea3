WITH r AS (
  SELECT 'temperature_readings' AS table_name, id, sensor_id, timestamp AT TIME ZONE 'UTC' AS ts FROM temperature_readings
  UNION ALL
  SELECT 'humidity_readings', id, sensor_id, timestamp AT TIME ZONE 'UTC' FROM humidity_readings
  UNION ALL
  SELECT 'motion_events', id, sensor_id, timestamp AT TIME ZONE 'UTC' FROM motion_events
)
SELECT table_name, id, sensor_id, ts AS timestamp, strftime(ts, '%Y_%m') AS month
FROM r
WHERE ts < TIMESTAMP '2024-11-01 00:00:00' OR ts >= TIMESTAMP '2025-02-01 00:00:00'
