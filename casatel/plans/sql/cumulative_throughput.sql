WITH b AS (
  SELECT DISTINCT run_id, batch_id, batch_size, processing_time, error_count, finished_at AT TIME ZONE 'UTC' AS finished_at
  FROM batch_metrics
),
starts AS (
  SELECT run_id, arg_min(epoch_us(finished_at), batch_id) AS first_us, arg_min(processing_time, batch_id) AS first_time
  FROM b GROUP BY run_id
),
s AS (
  SELECT run_id, batch_id, finished_at,
         sum(batch_size - error_count) OVER (PARTITION BY run_id ORDER BY batch_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stored_so_far
  FROM b
),
e AS (
  SELECT s.*, (epoch_us(finished_at) - first_us) / 1e6 + first_time AS elapsed_seconds
  FROM s JOIN starts USING (run_id)
)
SELECT run_id, batch_id, CAST(stored_so_far AS BIGINT) AS stored_so_far, elapsed_seconds,
       CASE WHEN elapsed_seconds = 0 THEN 0.0 ELSE stored_so_far / elapsed_seconds END AS throughput
FROM e
