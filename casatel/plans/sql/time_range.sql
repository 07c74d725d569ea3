SELECT id, sensor_id, value, timestamp AT TIME ZONE 'UTC' AS timestamp, created_at AT TIME ZONE 'UTC' AS created_at
FROM temperature_readings
WHERE timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2024-12-01 00:00:00'
  AND timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2025-01-01 00:00:00'
