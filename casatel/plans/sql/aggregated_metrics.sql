WITH u AS (
  SELECT 'temperature_readings' AS source_table, id, sensor_id, 'temperature' AS sensor_type, timestamp AT TIME ZONE 'UTC' AS ts,
         CAST(value AS DOUBLE) AS value, 'celsius' AS unit FROM temperature_readings
  UNION ALL SELECT 'humidity_readings', id, sensor_id, 'humidity', timestamp AT TIME ZONE 'UTC', CAST(value AS DOUBLE), 'percent' FROM humidity_readings
  UNION ALL SELECT 'motion_events', id, sensor_id, 'motion', timestamp AT TIME ZONE 'UTC', CASE WHEN detected THEN 1.0 ELSE 0.0 END, 'boolean' FROM motion_events
), sd AS (
  SELECT u.source_table, u.id, u.sensor_id, u.sensor_type, s.location, u.ts AS timestamp, u.value, u.unit
  FROM u JOIN sensors s ON u.sensor_id = s.sensor_id
)
SELECT sensor_type, sensor_id, location, unit,
       time_bucket(INTERVAL 5 MINUTE, timestamp, TIMESTAMP '1970-01-01 00:00:00') AS bucket_start,
       CAST(sum(CAST(round(value * 100) AS BIGINT)) AS DOUBLE) / (count(*) * 100.0) AS avg_value,
       min(value) AS min_value, max(value) AS max_value, count(*) AS row_count
FROM sd GROUP BY sensor_type, sensor_id, location, unit, bucket_start
