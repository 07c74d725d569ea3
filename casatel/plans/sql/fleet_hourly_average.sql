SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour,
       CAST(sum(CAST(value * 100 AS BIGINT)) AS DOUBLE) / (count(*) * 100.0) AS avg_temp
FROM temperature_readings
GROUP BY hour
ORDER BY hour
