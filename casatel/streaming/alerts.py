"""Streaming sustained alerts.

Rows can arrive out of order and a run can span micro-batches. The state is a table of
the rows that the watermark has not passed yet, and of each sensor's run that was open when it
did, as one row. Each micro-batch adds its rows, finds the runs among all rows behind the
watermark (no earlier row can still arrive there) and reports those that another row ended.
Runs are found by sensor and day, so no task holds a sensor's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casatel.operators.runs import consecutive_runs
from casatel.session import new_work_dir
from casatel.sources.schemas import SUSTAINED_ALERTS
from casatel.sources.store import TableStore
from casatel.sources.tables import stream_table, table_path
from casatel.streaming.common import epoch_write_id, run_to_end, streaming_session, watermark

ALERTS = "sustained_alerts"
STATE = "sensor_id string, timestamp timestamp, id long, run_start timestamp, run_end timestamp, readings long, max_value double, ended boolean"


def single_runs(readings: DataFrame) -> DataFrame:
    """Each reading in the shape of a run of its own, at the place of its last row."""
    at = F.col("timestamp")
    return readings.where(F.col("sensor_id").isNotNull() & at.isNotNull()).select(
        "sensor_id", "timestamp", "id", at.alias("run_start"), at.alias("run_end"), F.lit(1).cast("long").alias("readings"),
        F.col("value").cast("double").alias("max_value"),
    )


def joined_runs(settled: DataFrame, limit: float) -> DataFrame:
    """Runs above the limit among rows in the shape of runs, and whether another row `ended` them."""
    runs = consecutive_runs(
        settled, ["sensor_id"], ["timestamp", "id"], F.col("max_value") > limit, F.date_trunc("day", F.col("timestamp")),
        {"run_start": ("min", "run_start"), "run_end": ("max", "run_end"), "readings": ("sum", "readings"), "max_value": ("max", "max_value"), "id": ("last", "id")},
    ).drop("rows").withColumn("timestamp", F.col("run_end"))
    last = settled.groupBy("sensor_id").agg(F.max(F.struct("timestamp", "id")).alias("last"))
    return runs.join(last, "sensor_id").withColumn("ended", ~F.struct("timestamp", "id").eqNullSafe(F.col("last"))).drop("last")


def stream_sustained_alerts(spark: SparkSession, root: str, store: str | None = None, limit: float = 30.0,
                            duration_minutes: float = 5.0, delay: str = "1 hour", source_path: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sustained temperature alerts over stored readings as they arrive, each reported once.

    The watermark is the greatest timestamp of earlier micro-batches less `delay`; rows that arrive below it are dropped.
    The state lies in the checkpoint, and a repeated micro-batch starts from the state before it."""
    streaming_session(spark)
    ts = TableStore(spark, store or new_work_dir(spark, "stream-alerts"))
    checkpoint = checkpoint or f"{ts.path}/_checkpoints/alerts"
    written: list[str] = []

    def write_epoch(df: DataFrame, epoch_id: int) -> None:
        rows = single_runs(df)
        if epoch_id:
            before = ts.spark.read.schema(STATE).parquet(f"{checkpoint}/open_runs/epoch={epoch_id - 1}").where("not ended").drop("ended")
            rows = before.unionByName(rows.where(F.col("timestamp") >= watermark(before, "timestamp", delay)))
        passed = watermark(rows, "timestamp", delay)
        waiting = rows.where(F.col("timestamp") >= passed).withColumn("ended", F.lit(False))
        written.append(f"{checkpoint}/open_runs/epoch={epoch_id}")
        waiting.unionByName(joined_runs(rows.where(F.col("timestamp") < passed), limit)).write.mode("overwrite").parquet(written[-1])
        lasted = F.unix_micros("run_end") - F.unix_micros("run_start")
        fired = ts.spark.read.schema(STATE).parquet(written[-1]).where(F.col("ended") & (lasted >= int(duration_minutes * 60 * 1_000_000)))
        ts.append(ALERTS, fired.select(*SUSTAINED_ALERTS.names), epoch_write_id(ts, "alerts", checkpoint, epoch_id), ts_col="run_start")
        if len(written) > 2:  # a repeated micro-batch needs only the state before it
            ts.fs.delete(written.pop(0))

    rows = stream_table(spark, source_path or table_path(root, "temperature_readings"), "temperature_readings",
                        max_files_per_trigger)
    run_to_end(rows.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint), f"sustained_alerts_{abs(hash(ts.path)) % 10**8}")
    return ts.read(ALERTS, SUSTAINED_ALERTS)
