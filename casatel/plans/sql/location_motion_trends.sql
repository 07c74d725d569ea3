SELECT m.sensor_id, s.location, date_trunc('hour', m.timestamp AT TIME ZONE 'UTC') AS hour, count(*) AS total_events,
       CAST(count(*) FILTER (WHERE m.detected) AS DOUBLE) / count(*) * 100.0 AS activity_rate
FROM motion_events m JOIN sensors s ON m.sensor_id = s.sensor_id
WHERE m.timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-01-31 00:00:00'
GROUP BY m.sensor_id, s.location, hour
ORDER BY hour, m.sensor_id
