WITH b AS (
  SELECT DISTINCT run_id, batch_id, batch_size, processing_time, error_count, finished_at AT TIME ZONE 'UTC' AS finished_at
  FROM batch_metrics
),
starts AS (
  SELECT run_id, arg_min(epoch_us(finished_at), batch_id) AS first_us, arg_min(processing_time, batch_id) AS first_time
  FROM b GROUP BY run_id
),
w AS (
  SELECT run_id, batch_id, finished_at,
         avg(processing_time) OVER win AS avg_processing_time,
         avg(CAST(batch_size AS DOUBLE)) OVER win AS avg_batch_size,
         sum(error_count) OVER win AS error_total,
         sum(batch_size) OVER win AS size_total
  FROM b
  WINDOW win AS (PARTITION BY run_id ORDER BY batch_id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
),
e AS (
  SELECT w.*, (epoch_us(finished_at) - first_us) / 1e6 + first_time AS elapsed
  FROM w JOIN starts USING (run_id)
)
SELECT run_id, batch_id, avg_processing_time, avg_batch_size, CAST(error_total AS BIGINT) AS error_total,
       CASE WHEN elapsed = 0 THEN 0.0 ELSE size_total / elapsed END AS readings_per_second
FROM e
