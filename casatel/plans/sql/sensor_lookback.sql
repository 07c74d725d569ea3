SELECT id, sensor_id, value, timestamp AT TIME ZONE 'UTC' AS timestamp, created_at AT TIME ZONE 'UTC' AS created_at
FROM temperature_readings
WHERE sensor_id = 'temp_sensor_1' AND timestamp AT TIME ZONE 'UTC' > TIMESTAMP '2025-01-31 00:00:00'
