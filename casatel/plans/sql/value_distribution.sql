WITH v AS (
  SELECT 'temperature' AS sensor_type, CAST(value * 100 AS BIGINT) AS c, 100 AS w FROM temperature_readings
  UNION ALL
  SELECT 'humidity', CAST(value * 100 AS BIGINT), 200 FROM humidity_readings
), h AS (
  SELECT sensor_type, w, floor(c / w) AS b, count(*) AS row_count FROM v GROUP BY sensor_type, w, b
)
SELECT sensor_type, b * w / 100.0 AS bin_start, (b + 1) * w / 100.0 AS bin_end, row_count,
       row_count / sum(row_count) OVER (PARTITION BY sensor_type) AS share,
       sum(row_count) OVER (PARTITION BY sensor_type ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(row_count) OVER (PARTITION BY sensor_type) AS cumulative_share
FROM h
