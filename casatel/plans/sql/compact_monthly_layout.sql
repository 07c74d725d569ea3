WITH r AS (
  SELECT 'temperature_readings' AS table_name, timestamp AT TIME ZONE 'UTC' AS ts FROM temperature_readings
  UNION ALL SELECT 'humidity_readings', timestamp AT TIME ZONE 'UTC' FROM humidity_readings
  UNION ALL SELECT 'motion_events', timestamp AT TIME ZONE 'UTC' FROM motion_events
)
SELECT table_name, strftime(ts, '%Y_%m') AS month, count(*) AS row_count, min(ts) AS min_timestamp,
       max(ts) AS max_timestamp
FROM r GROUP BY table_name, month
