WITH applied AS (
  SELECT * FROM sensor_updates WHERE type IS NOT NULL
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY sensor_id ORDER BY changed_at DESC, change_id DESC) AS last_rank,
         min(changed_at) OVER (PARTITION BY sensor_id) AS first_changed
  FROM applied
), last AS (
  SELECT sensor_id, type, location, changed_at, first_changed FROM ranked WHERE last_rank = 1
)
SELECT coalesce(s.sensor_id, u.sensor_id) AS sensor_id,
       CASE WHEN u.sensor_id IS NOT NULL THEN u.type ELSE s.type END AS type,
       CASE WHEN u.sensor_id IS NOT NULL THEN u.location ELSE s.location END AS location,
       CASE WHEN s.sensor_id IS NOT NULL THEN s.status ELSE 'active' END AS status,
       (CASE WHEN s.sensor_id IS NOT NULL THEN s.last_reading END) AT TIME ZONE 'UTC' AS last_reading,
       (CASE WHEN s.sensor_id IS NOT NULL THEN s.created_at ELSE u.first_changed END) AT TIME ZONE 'UTC' AS created_at,
       (CASE WHEN u.sensor_id IS NOT NULL THEN u.changed_at ELSE s.updated_at END) AT TIME ZONE 'UTC' AS updated_at
FROM sensors s FULL OUTER JOIN last u ON s.sensor_id = u.sensor_id
