WITH t AS (
  SELECT 'temperature' AS sensor_type, sensor_id, value, timestamp AT TIME ZONE 'UTC' AS ts FROM temperature_readings
  UNION ALL
  SELECT 'humidity', sensor_id, value, timestamp AT TIME ZONE 'UTC' FROM humidity_readings
)
SELECT t.sensor_type, t.sensor_id, s.location, date_trunc('hour', t.ts) AS hour,
       CAST(sum(CAST(t.value * 100 AS BIGINT)) AS DOUBLE) / (count(*) * 100.0) AS avg_value,
       CAST(min(t.value) AS DOUBLE) AS min_value, CAST(max(t.value) AS DOUBLE) AS max_value
FROM t JOIN sensors s ON t.sensor_id = s.sensor_id
WHERE t.ts >= TIMESTAMP '2025-01-31 00:00:00'
GROUP BY t.sensor_type, t.sensor_id, s.location, hour
ORDER BY hour, t.sensor_type, t.sensor_id
