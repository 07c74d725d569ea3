WITH r AS (
  SELECT m.sensor_id, s.location, date_trunc('hour', m.timestamp AT TIME ZONE 'UTC') AS hour,
         CAST(count(*) FILTER (WHERE m.detected) AS DOUBLE) / count(*) * 100.0 AS activity_rate
  FROM motion_events m JOIN sensors s ON m.sensor_id = s.sensor_id
  WHERE m.timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-01-31 00:00:00' AND s.location IS NOT NULL
  GROUP BY m.sensor_id, s.location, hour
)
SELECT location,
       round_even(avg(activity_rate) * 100, 0) / 100 AS avg_rate,
       round_even(max(activity_rate) * 100, 0) / 100 AS max_rate,
       round_even(min(activity_rate) * 100, 0) / 100 AS min_rate
FROM r GROUP BY location
