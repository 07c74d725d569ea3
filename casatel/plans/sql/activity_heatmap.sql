WITH r AS (
  SELECT m.sensor_id, s.location, date_trunc('hour', m.timestamp AT TIME ZONE 'UTC') AS hour,
         CAST(count(*) FILTER (WHERE m.detected) AS DOUBLE) / count(*) * 100.0 AS activity_rate
  FROM motion_events m JOIN sensors s ON m.sensor_id = s.sensor_id
  WHERE m.timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-01-31 00:00:00' AND s.location IS NOT NULL
  GROUP BY m.sensor_id, s.location, hour
), labels AS (
  SELECT lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS hour_label FROM range(24) t(h)
), means AS (
  SELECT location, strftime(hour, '%H') || ':00' AS hour_label, avg(activity_rate) AS activity_rate
  FROM r GROUP BY location, hour_label
)
SELECT l.location, labels.hour_label, coalesce(means.activity_rate, 0.0) AS activity_rate
FROM (SELECT DISTINCT location FROM r) l CROSS JOIN labels
LEFT JOIN means ON means.location = l.location AND means.hour_label = labels.hour_label
