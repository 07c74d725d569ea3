SELECT 'sensors' AS table_name, true AS readable, count(*) > 0 AS has_rows FROM sensors
UNION ALL SELECT 'temperature_readings', true, count(*) > 0 FROM temperature_readings
UNION ALL SELECT 'humidity_readings', true, count(*) > 0 FROM humidity_readings
UNION ALL SELECT 'motion_events', true, count(*) > 0 FROM motion_events
