"""Ingest-health and alert jobs over the batch log and the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.functions.timefmt import ts_lit
from casatel.operators import alerts as AL
from casatel.operators import monitoring as M
from casatel.operators import partitions as P
from casatel.plans import quality as PQ
from casatel.plans import storage as PS
from casatel.sources.tables import Tables


def rolling_performance(spark: SparkSession, root: str, window: int = M.HEALTH_WINDOW) -> DataFrame:
    return M.rolling_performance(Tables(spark, root).batch_metrics, window).drop("finished_at")


def cumulative_throughput(spark: SparkSession, root: str) -> DataFrame:
    return M.cumulative_throughput(Tables(spark, root).batch_metrics)


def latency_alerts(spark: SparkSession, root: str, limit: float = 1.0, duration_minutes: float = 2.0) -> DataFrame:
    return M.latency_alerts(Tables(spark, root).batch_metrics, limit, duration_minutes)


def sustained_alerts(spark: SparkSession, root: str, limit: float = 30.0, duration_minutes: float = 5.0) -> DataFrame:
    return AL.sustained_alerts(Tables(spark, root).temperature_readings, limit, duration_minutes)


PERF_METRICS = (
    ("readings_per_second", "readings_per_second"),
    ("avg_processing_time", "avg_processing_time"),
    ("avg_batch_size", "avg_batch_size"),
    ("error_count", "error_total"),
)


def health_report(spark: SparkSession, root: str, store: str | None = None, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """One report in the long metrics-table shape (timestamp, component,
    metric_name, metric_value, status): the latest run's performance, quality
    per type, and row counts per partition of the monthly layout (counted
    from the current tables; the counts do not depend on the layout)."""
    t = Tables(spark, root)
    perf = M.rolling_performance(t.batch_metrics)
    # The run that finished last (ties: greater run_id), then its last batch by batch_id.
    runs = perf.groupBy("run_id").agg(
        F.max("finished_at").alias("_finished"),
        F.max_by(F.struct(*[c for _, c in PERF_METRICS]), "batch_id").alias("_p"),
    )
    last = runs.agg(F.max_by("_p", F.struct("_finished", "run_id")).alias("p"))
    perf_rows = last.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric_name"), F.coalesce(F.col(f"p.{col}").cast("double"), F.lit(0.0)).alias("metric_value"))
        for name, col in PERF_METRICS
    ]))).select(F.lit("performance").alias("component"), "metric_name", "metric_value")

    report = PQ.quality_report(spark, root)
    q_rows = report.select("sensor_type", F.inline(F.array(*[
        F.struct(F.lit(suffix).alias("m"), F.col(c).cast("double").alias("metric_value"))
        for suffix, c in (("total_readings", "total_readings"), ("error_rate", "error_rate"),
                          ("missing_rate", "missing_rate"), ("out_of_range_rate", "out_of_range_rate"))
    ]))).select(
        F.lit("quality").alias("component"),
        F.concat(F.col("sensor_type"), F.lit("_"), F.col("m")).alias("metric_name"), "metric_value",
    )

    cur = PS.Current(spark, root, store, "health")
    inv = P.partition_row_counts(spark, {n: cur.read(n) for n in K.STORED_TABLES})
    s_rows = inv.select(
        F.lit("storage").alias("component"),
        F.concat(F.col("partition_name"), F.lit("_row_count")).alias("metric_name"),
        F.col("row_count").cast("double").alias("metric_value"),
    )
    rows = perf_rows.unionByName(q_rows).unionByName(s_rows)
    status = F.when(F.col("component") == "performance", F.lit("ok")).otherwise(F.lit("info"))
    return rows.select(ts_lit(as_of).alias("timestamp"), "component", "metric_name", "metric_value", status.alias("status"))
