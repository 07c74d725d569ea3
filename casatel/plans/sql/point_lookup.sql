SELECT id, sensor_id, value, timestamp AT TIME ZONE 'UTC' AS timestamp, created_at AT TIME ZONE 'UTC' AS created_at
FROM temperature_readings WHERE id IN (1, 2, 3)
