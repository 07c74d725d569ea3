SELECT date_trunc('day', timestamp AT TIME ZONE 'UTC') AS day,
       CAST(sum(CAST(value * 100 AS BIGINT)) AS DOUBLE) / (count(*) * 100.0) AS avg_temp
FROM temperature_readings
WHERE sensor_id = 'temp_sensor_1'
  AND timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-01-01 00:00:00'
  AND timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2025-02-01 00:00:00'
GROUP BY day
ORDER BY day
