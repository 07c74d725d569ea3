WITH t AS (
  SELECT 'temperature' AS sensor_type, sensor_id, value, timestamp AT TIME ZONE 'UTC' AS ts FROM temperature_readings
  UNION ALL
  SELECT 'humidity', sensor_id, value, timestamp AT TIME ZONE 'UTC' FROM humidity_readings
)
SELECT sensor_type, sensor_id, date_trunc('hour', ts) AS hour,
       CAST(sum(CAST(value * 100 AS BIGINT)) AS DOUBLE) / (count(*) * 100.0) AS avg,
       CAST(min(value) AS DOUBLE) AS min, CAST(max(value) AS DOUBLE) AS max
FROM t
WHERE ts >= TIMESTAMP '2025-01-31 00:00:00' AND ts < TIMESTAMP '2025-02-01 00:00:00'
GROUP BY sensor_type, sensor_id, hour
