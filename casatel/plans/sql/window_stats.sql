WITH t AS (
  SELECT 'temperature' AS sensor_type, sensor_id, value, timestamp AT TIME ZONE 'UTC' AS ts FROM temperature_readings
  UNION ALL
  SELECT 'humidity', sensor_id, value, timestamp AT TIME ZONE 'UTC' FROM humidity_readings
)
SELECT sensor_type, sensor_id,
       CAST(min(value) AS DOUBLE) AS min_value, CAST(max(value) AS DOUBLE) AS max_value,
       CAST(sum(CAST(value * 100 AS BIGINT)) AS DOUBLE) / (count(*) * 100.0) AS avg_value,
       count(*) AS row_count,
       coalesce(stddev_samp(CAST(value AS DOUBLE)), 0.0) AS std_dev,
       TIMESTAMP '2025-01-31 23:55:00' AS window_start, TIMESTAMP '2025-02-01 00:00:00' AS window_end
FROM t
WHERE ts >= TIMESTAMP '2025-01-31 23:55:00' AND ts < TIMESTAMP '2025-02-01 00:00:00'
GROUP BY sensor_type, sensor_id
