WITH r AS (
  SELECT sensor_id, id, timestamp AT TIME ZONE 'UTC' AS ts, value
  FROM temperature_readings WHERE sensor_id IS NOT NULL
),
g AS (
  SELECT *, value > 30.0 AS hot,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts, id)
           - row_number() OVER (PARTITION BY sensor_id, value > 30.0 ORDER BY ts, id) AS island
  FROM r
),
runs AS (
  SELECT sensor_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings,
         CAST(max(value) AS DOUBLE) AS max_value
  FROM g WHERE hot GROUP BY sensor_id, island
)
SELECT sensor_id, run_start, run_end, readings, max_value
FROM runs
WHERE epoch_us(run_end) - epoch_us(run_start) >= 300000000
