SELECT sensor_id, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour, count(*) AS total_events,
       CAST(count(*) FILTER (WHERE detected) AS DOUBLE) / count(*) * 100.0 AS activity_rate
FROM motion_events
WHERE timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-01-31 00:00:00'
  AND timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2025-02-01 00:00:00'
GROUP BY sensor_id, hour
