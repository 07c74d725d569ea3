WITH k AS (
  SELECT 'temperature_readings' AS table_name,
         timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 30 DAY AS keep
  FROM temperature_readings
  UNION ALL SELECT 'humidity_readings', timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 30 DAY
  FROM humidity_readings
  UNION ALL SELECT 'motion_events', timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 7 DAY
  FROM motion_events
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE NOT keep) AS rows_removed,
       count(*) FILTER (WHERE keep) AS rows_kept
FROM k GROUP BY table_name
