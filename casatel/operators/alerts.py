"""Sustained alerts: a condition held over consecutive readings for a duration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casatel.operators.runs import consecutive_runs


def sustained_alerts(temperature: DataFrame, limit: float = 30.0, duration_minutes: float = 5.0,
                     bucket: str = "day") -> DataFrame:
    """Runs of consecutive readings above `limit` (per sensor, by timestamp then
    id) whose last timestamp minus first is at least the duration."""
    rows = temperature.where(F.col("sensor_id").isNotNull())
    runs = consecutive_runs(
        rows, ["sensor_id"], ["timestamp", "id"], F.col("value") > limit,
        F.date_trunc(bucket, F.col("timestamp")),
        {
            "run_start": ("min", "timestamp"),
            "run_end": ("max", "timestamp"),
            "max_value": ("max", "value"),
        },
    )
    lasted = F.unix_micros("run_end") - F.unix_micros("run_start")
    fired = runs.where(lasted >= int(duration_minutes * 60 * 1_000_000))
    return fired.select(
        "sensor_id", "run_start", "run_end", F.col("rows").alias("readings"),
        F.col("max_value").cast("double").alias("max_value"),
    )
