SELECT sensor_id, date_trunc('month', timestamp AT TIME ZONE 'UTC') AS month,
       CAST(sum(CAST(value * 100 AS BIGINT)) AS DOUBLE) / (count(*) * 100.0) AS avg_temp
FROM temperature_readings
WHERE timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2024-12-01 00:00:00'
  AND timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2025-03-01 00:00:00'
GROUP BY sensor_id, month
ORDER BY sensor_id NULLS LAST, month
