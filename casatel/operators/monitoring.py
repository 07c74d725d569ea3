"""Ingest health from the batch log: rolling performance, throughput and
latency alerts. Each batch log row is one processed batch of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casatel.operators.runs import consecutive_runs
from casatel.operators.sequences import trailing_window, with_running_sums

# Batch-id slice used to spread one long run over several tasks.
BATCH_BUCKET = 10_000
HEALTH_WINDOW = 100


def distinct_batches(log: DataFrame) -> DataFrame:
    """A row logged twice counts once (the copies are identical)."""
    return log.dropDuplicates(["run_id", "batch_id"])


def run_starts(log: DataFrame) -> DataFrame:
    """Start of each run: its first batch's finished_at minus that batch's
    time, kept as the two parts so elapsed seconds are exact."""
    first = log.groupBy("run_id").agg(F.min_by(F.struct("finished_at", "processing_time"), "batch_id").alias("_f"))
    return first.select(
        "run_id", F.unix_micros(F.col("_f.finished_at")).alias("_first_us"),
        F.col("_f.processing_time").alias("_first_time"),
    )


def _elapsed_seconds():
    """Seconds from the run's start to this batch's finished_at."""
    return (F.unix_micros("finished_at") - F.col("_first_us")) / 1e6 + F.col("_first_time")


def _bucket():
    return F.floor(F.col("batch_id") / BATCH_BUCKET).cast("long")


def rolling_performance(batch_log: DataFrame, window: int = HEALTH_WINDOW) -> DataFrame:
    """Per batch, over its run's last `window` batches: mean time, mean size,
    error total, and readings per second since the run's start."""
    log = distinct_batches(batch_log)
    rolled = trailing_window(
        log, ["run_id"], ["batch_id"], _bucket(), window,
        {
            "avg_processing_time": F.avg("processing_time"),
            "avg_batch_size": F.avg(F.col("batch_size").cast("double")),
            "error_total": F.sum("error_count"),
            "_size_total": F.sum("batch_size"),
        },
    )
    out = rolled.join(run_starts(log), "run_id")
    elapsed = _elapsed_seconds()
    rate = F.when(elapsed == 0, F.lit(0.0)).otherwise(F.col("_size_total") / elapsed)
    return out.select(
        "run_id", "batch_id", "avg_processing_time", "avg_batch_size",
        F.col("error_total").cast("long").alias("error_total"), rate.alias("readings_per_second"),
        "finished_at",
    )


def cumulative_throughput(batch_log: DataFrame) -> DataFrame:
    """Readings stored so far in the run, and throughput since the run began."""
    log = distinct_batches(batch_log)
    summed = with_running_sums(
        log, ["run_id"], ["batch_id"], _bucket(),
        {"stored_so_far": F.col("batch_size") - F.col("error_count")},
    )
    out = summed.join(run_starts(log), "run_id")
    elapsed = _elapsed_seconds()
    return out.select(
        "run_id", "batch_id", F.col("stored_so_far").cast("long").alias("stored_so_far"),
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed == 0, F.lit(0.0)).otherwise(F.col("stored_so_far") / elapsed).alias("throughput"),
    )


def latency_alerts(batch_log: DataFrame, limit: float = 1.0, duration_minutes: float = 2.0) -> DataFrame:
    """Runs of consecutive slow batches (time > limit) lasting at least the duration."""
    log = distinct_batches(batch_log)
    runs = consecutive_runs(
        log, ["run_id"], ["batch_id"], F.col("processing_time") > limit, _bucket(),
        {
            "first_batch_id": ("min", "batch_id"),
            "last_batch_id": ("max", "batch_id"),
            "run_start": ("first", "finished_at"),
            "run_end": ("last", "finished_at"),
            "max_processing_time": ("max", "processing_time"),
        },
    )
    lasted = F.unix_micros("run_end") - F.unix_micros("run_start")
    fired = runs.where(lasted >= int(duration_minutes * 60 * 1_000_000))
    return fired.select(
        "run_id", "first_batch_id", "last_batch_id", F.col("rows").alias("batches"),
        "run_start", "run_end", "max_processing_time",
    )
