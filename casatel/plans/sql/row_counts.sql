SELECT 'temperature_readings' AS table_name, strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS row_count
FROM temperature_readings GROUP BY month
UNION ALL
SELECT 'humidity_readings', strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) FROM humidity_readings GROUP BY month
UNION ALL
SELECT 'motion_events', strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) FROM motion_events GROUP BY month
