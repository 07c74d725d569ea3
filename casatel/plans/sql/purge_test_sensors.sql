WITH m AS (
  SELECT 'temperature_readings' AS table_name, coalesce(sensor_id LIKE 'test_%', false) AS hit FROM temperature_readings
  UNION ALL SELECT 'humidity_readings', coalesce(sensor_id LIKE 'test_%', false) FROM humidity_readings
  UNION ALL SELECT 'motion_events', coalesce(sensor_id LIKE 'test_%', false) FROM motion_events
  UNION ALL SELECT 'sensors', coalesce(sensor_id LIKE 'test_%', false) FROM sensors
)
SELECT table_name, count(*) FILTER (WHERE hit) AS rows_removed, count(*) FILTER (WHERE NOT hit) AS rows_kept
FROM m GROUP BY table_name
