WITH v AS (
  SELECT 'temp' AS p, sensor_id, CAST(value * 100 AS BIGINT) AS c, CAST(value AS DOUBLE) AS x, time_bucket(INTERVAL 5 MINUTE, timestamp AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01 00:00:00') AS ws
  FROM temperature_readings WHERE true
  UNION ALL
  SELECT 'humidity', sensor_id, CAST(value * 100 AS BIGINT), CAST(value AS DOUBLE), time_bucket(INTERVAL 5 MINUTE, timestamp AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01 00:00:00')
  FROM humidity_readings WHERE true
), a AS (
  SELECT p, sensor_id, ws, min(c) AS mn, max(c) AS mx, sum(c) AS s, count(*) AS n,
         coalesce(stddev_samp(x), 0.0) AS sd
  FROM v GROUP BY p, sensor_id, ws
), m AS (
  SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, timestamp AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01 00:00:00') AS ws, count(*) AS n, count(*) FILTER (WHERE detected) AS k
  FROM motion_events WHERE true GROUP BY sensor_id, ws
), r AS (
  SELECT sensor_id, p || '_min' AS metric_name, CAST(mn / 100.0 AS DECIMAL(10,2)) AS value, ws FROM a
  UNION ALL SELECT sensor_id, p || '_max', CAST(mx / 100.0 AS DECIMAL(10,2)), ws FROM a
  UNION ALL SELECT sensor_id, p || '_avg',
    CAST(CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n) ELSE -((-2 * s + n) // (2 * n)) END AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)), ws FROM a
  UNION ALL SELECT sensor_id, p || '_std', CAST(round(sd, 2) AS DECIMAL(10,2)), ws FROM a
  UNION ALL SELECT sensor_id, 'motion_rate',
    CAST(CAST((2 * 10000 * k + n) // (2 * n) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)), ws FROM m
)
SELECT sensor_id, metric_name, value, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end FROM r
