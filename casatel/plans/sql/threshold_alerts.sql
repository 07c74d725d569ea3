SELECT 'temperature' AS sensor_type, id, sensor_id, timestamp AT TIME ZONE 'UTC' AS timestamp, CAST(value AS DOUBLE) AS value,
       CASE WHEN value < 18 THEN 'low' ELSE 'high' END AS alert
FROM temperature_readings WHERE value < 18 OR value > 28
UNION ALL
SELECT 'humidity', id, sensor_id, timestamp AT TIME ZONE 'UTC', CAST(value AS DOUBLE),
       CASE WHEN value < 35 THEN 'low' ELSE 'high' END
FROM humidity_readings WHERE value < 35 OR value > 65
