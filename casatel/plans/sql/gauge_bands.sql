WITH u AS (
  SELECT 'temperature' AS sensor_type, id, sensor_id, CAST(value AS DOUBLE) AS value, timestamp AT TIME ZONE 'UTC' AS ts FROM temperature_readings
  UNION ALL SELECT 'humidity', id, sensor_id, CAST(value AS DOUBLE), timestamp AT TIME ZONE 'UTC' FROM humidity_readings
  UNION ALL SELECT 'motion', id, sensor_id, CASE WHEN detected THEN 1.0 ELSE 0.0 END, timestamp AT TIME ZONE 'UTC' FROM motion_events
), ranked AS (
  SELECT u.*, s.location, row_number() OVER (PARTITION BY u.sensor_type, u.sensor_id ORDER BY u.ts DESC, u.id DESC) AS rn
  FROM u JOIN sensors s ON u.sensor_id = s.sensor_id
), latest AS (
  SELECT sensor_type, sensor_id, id, value, ts AS timestamp, location FROM ranked WHERE rn = 1
)
SELECT sensor_type, sensor_id, value,
       CASE WHEN sensor_type = 'temperature' THEN (CASE WHEN value < 19.95 THEN 'low' WHEN value < 24.9 THEN 'medium' ELSE 'high' END)
            ELSE (CASE WHEN value < 43.2 THEN 'low' WHEN value < 56.4 THEN 'medium' ELSE 'high' END) END AS band,
       CASE WHEN sensor_type = 'temperature' THEN value > 28 ELSE value > 65 END AS over_threshold
FROM latest WHERE sensor_type IN ('temperature', 'humidity')
