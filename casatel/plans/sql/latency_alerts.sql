WITH b AS (
  SELECT DISTINCT run_id, batch_id, batch_size, processing_time, error_count, finished_at AT TIME ZONE 'UTC' AS finished_at
  FROM batch_metrics
),
g AS (
  SELECT *, processing_time > 1.0 AS slow,
         row_number() OVER (PARTITION BY run_id ORDER BY batch_id)
           - row_number() OVER (PARTITION BY run_id, processing_time > 1.0 ORDER BY batch_id) AS island
  FROM b
),
runs AS (
  SELECT run_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS batches,
         arg_min(finished_at, batch_id) AS run_start, arg_max(finished_at, batch_id) AS run_end,
         max(processing_time) AS max_processing_time
  FROM g WHERE slow GROUP BY run_id, island
)
SELECT run_id, first_batch_id, last_batch_id, batches, run_start, run_end, max_processing_time
FROM runs
WHERE epoch_us(run_end) - epoch_us(run_start) >= 120000000
