"""Streaming window metrics, quality counters and latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from casatel import constants as K
from casatel.functions.numeric import cents
from casatel.functions.timefmt import bucket_start
from casatel.operators import analytics as A
from casatel.operators import decode as D
from casatel.operators import quality as Q
from casatel.operators import validate as V
from casatel.operators.registry import sized_broadcast
from casatel.plans.ingest import store_new
from casatel.session import new_work_dir
from casatel.sources.schemas import METRICS
from casatel.sources.store import TableStore, months_of
from casatel.sources.tables import Tables, stream_table, table_path
from casatel.streaming.common import epoch_write_id, query_id, run_to_end, streaming_session, watermark

ANALYTICS_TABLE = "sensor_analytics"
METRIC_SCHEMA = METRICS


def _paths(root: str, paths: dict | None) -> dict[str, str]:
    return {n: (paths or {}).get(n) or table_path(root, n) for n in K.STORED_TABLES}


def stored_reading_stream(spark: SparkSession, root: str, paths: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The three stored tables as one stream: sensor_type, id, sensor_id,
    timestamp, value (double), value_cents, detected."""
    parts = []
    for name, path in _paths(root, paths).items():
        s = stream_table(spark, path, name, max_files_per_trigger)
        t = K.TYPE_OF_TABLE[name]
        if name == "motion_events":
            v, c, d = F.col("detected").cast("double"), F.col("detected").cast("long") * 100, F.col("detected")
        else:
            v, c, d = F.col("value").cast("double"), cents(F.col("value")), F.lit(None).cast("boolean")
        parts.append(s.select(F.lit(t).alias("sensor_type"), "id", "sensor_id", "timestamp",
                              v.alias("value"), c.alias("value_cents"), d.alias("detected")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


WINDOW_KEY = ["sensor_type", "sensor_id", "window_start", "window_end"]


def partial_windows(rows: DataFrame, size_minutes: int) -> DataFrame:
    """Aggregates of each sensor's aligned windows that can be merged with those of other rows, in whole cents."""
    start = bucket_start(F.col("timestamp"), size_minutes)
    length = F.make_dt_interval(mins=F.lit(int(size_minutes)))
    rows = rows.select("sensor_type", "sensor_id", "timestamp", "value_cents", "detected", start.alias("window_start"), (start + length).alias("window_end"))
    return rows.groupBy(*WINDOW_KEY).agg(
        F.min("value_cents").alias("low"), F.max("value_cents").alias("high"), F.sum("value_cents").alias("sum_cents"),
        F.sum(F.col("value_cents") * F.col("value_cents")).alias("squares"), F.count(F.lit(1)).alias("row_count"),
        F.count_if("detected").alias("active_count"), F.max("timestamp").alias("last"),
    )


def merged_windows(parts: DataFrame) -> DataFrame:
    total = ("sum_cents", "squares", "row_count", "active_count")
    return parts.groupBy(*WINDOW_KEY).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), *(F.sum(c).alias(c) for c in total), F.max("last").alias("last")
    )


def stream_window_analytics(spark: SparkSession, root: str, store: str | None = None, delay: str = "1 hour",
                            paths: dict | None = None, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None, size_minutes: int = 5) -> DataFrame:
    """Aligned event-time windows per sensor, each appended to the metrics table once, when the watermark reaches its end.

    The watermark is the greatest timestamp of earlier micro-batches less `delay`; rows that arrive below it are dropped,
    also where their window is still open. Each micro-batch merges its rows into the open windows, which the next one reads
    from a table of its own, so one that is repeated gives the same result."""
    streaming_session(spark)
    ts = TableStore(spark, store or new_work_dir(spark, "stream-windows"))
    checkpoint = checkpoint or f"{ts.path}/_checkpoints/windows"
    written: list[str] = []

    def write_epoch(df: DataFrame, epoch_id: int) -> None:
        state = f"{ts.path}/open_windows/{query_id(ts, checkpoint)}"
        if epoch_id == 0:
            windows = partial_windows(df, size_minutes)
        else:
            before = ts.spark.read.parquet(f"{state}/epoch={epoch_id - 1}")
            passed = watermark(before, "last", delay)
            fresh = partial_windows(df.where(F.col("timestamp") >= passed), size_minutes)
            windows = merged_windows(before.where(F.col("window_end") > passed).unionByName(fresh))
        windows.write.mode("overwrite").parquet(f"{state}/epoch={epoch_id}")
        written.append(f"{state}/epoch={epoch_id}")
        windows = ts.spark.read.schema(windows.schema).parquet(written[-1])
        # The window with the greatest timestamp ends after it, so it is open and keeps that timestamp.
        closed = windows.where(F.col("window_end") <= watermark(windows, "last", delay))
        ts.append(ANALYTICS_TABLE, window_metric_rows(closed), epoch_write_id(ts, "windows", checkpoint, epoch_id), ts_col="window_start")
        if len(written) > 2:  # a repeated micro-batch needs only the state before it
            ts.fs.delete(written.pop(0))

    rows = stored_reading_stream(spark, root, paths, max_files_per_trigger)
    run_to_end(rows.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint), f"window_analytics_{abs(hash(ts.path)) % 10**8}")
    return ts.read(ANALYTICS_TABLE, METRIC_SCHEMA)


def window_metric_rows(closed: DataFrame) -> DataFrame:
    """Metric rows of closed windows, one row per type, sensor and window before."""
    n = F.col("row_count").cast("decimal(19,0)")
    spread = (n * F.col("squares") - F.col("sum_cents").cast("decimal(18,0)") * F.col("sum_cents")).cast("double")
    deviation = F.when(F.col("row_count") > 1, F.sqrt(spread / (n * (n - 1)).cast("double")) / 100).otherwise(0.0)
    closed = closed.withColumns({
        "min_value": F.col("low") / 100, "max_value": F.col("high") / 100, "std_dev": deviation, "total_count": F.col("row_count"),
    })
    keys = ["sensor_id", "window_start", "window_end"]
    st = F.col("sensor_type")
    metrics = (
        F.when(st == "temperature", A.value_metrics("temp"))
        .when(st == "humidity", A.value_metrics("humidity"))
        .when(st == "motion", A.motion_metrics())
    )
    return A.metric_rows(closed, metrics, keys).select(*A.SENSOR_ANALYTICS_COLUMNS)


# The readings counted so far, by month, and what each micro-batch added to the counters.
COUNTED, COUNTS = "counted_readings", "quality_counts"


def stream_quality_counters(spark: SparkSession, root: str, store: str | None = None,
                            source_path: str | None = None, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running validator counters per sensor type; each micro-batch publishes what it adds to them.

    Readings redelivered in a later micro-batch are looked up among the counted ones of their month."""
    streaming_session(spark)
    ts = TableStore(spark, store or new_work_dir(spark, "stream-quality"))
    checkpoint = checkpoint or f"{ts.path}/_checkpoints/quality"
    source = stream_table(spark, source_path or table_path(root, "reading_batches"), "reading_batches",
                          max_files_per_trigger)

    def add_counts(new: DataFrame, attempt: str) -> None:
        counts = new.groupBy("sensor_type").agg(F.max("received_at").alias("received_at"), *Q.counter_aggs())
        ts.append(COUNTS, counts, attempt, ts_col="received_at", part_of=COUNTED)

    def write_epoch(df: DataFrame, epoch_id: int) -> None:
        counted = Q.counted_rows(V.validate_readings(D.decode_reading_batches(df)))
        counted = counted.select("batch_id", "position", "received_at", "sensor_type", "error")
        write_id = epoch_write_id(ts, "quality", checkpoint, epoch_id)
        store_new(ts, COUNTED, counted, ["batch_id", "position"], "received_at", months_of(df, "received_at"), write_id, add_counts)

    run_to_end(source.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint), f"quality_counters_{abs(hash(ts.path)) % 10**8}")
    return current_counters(ts)


def current_counters(ts: TableStore) -> DataFrame:
    """The counters per type over all finished micro-batches (zeros for a type never seen)."""
    names = Q.COUNTER_COLUMNS[1:]
    added = ts.read(COUNTS, StructType([StructField("sensor_type", StringType()), *(StructField(c, LongType()) for c in names)]))
    return Q.with_all_types(added.groupBy("sensor_type").agg(*(F.sum(c).alias(c) for c in names)))


# One row per sensor, and the rows that each micro-batch changed.
LATEST, LATEST_CHANGES = "latest_state", "latest_state_changes"
LATEST_SCHEMA = StructType([
    StructField("sensor_type", StringType()), StructField("sensor_id", StringType()), StructField("id", LongType()),
    StructField("value", DoubleType()), StructField("timestamp", TimestampType()), StructField("location", StringType()),
])


def newest(rows: DataFrame) -> DataFrame:
    """Each sensor's row with the greatest timestamp, then the greatest id."""
    rest = [c for c in rows.columns if c not in ("sensor_type", "sensor_id", "timestamp", "id")]
    top = rows.groupBy("sensor_type", "sensor_id").agg(F.max(F.struct("timestamp", "id", *rest)).alias("top"))
    return top.select("sensor_type", "sensor_id", "top.*")


def stream_latest_state(spark: SparkSession, root: str, store: str | None = None, paths: dict | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each registered sensor's newest reading, kept current as stored rows arrive.

    Each micro-batch merges its newest readings into the state, a table of one row per sensor, and publishes the changed
    rows beside it."""
    streaming_session(spark)
    ts = TableStore(spark, store or new_work_dir(spark, "stream-latest"))
    checkpoint = checkpoint or f"{ts.path}/_checkpoints/latest"
    sensors = sized_broadcast(Tables(spark, root).sensors.select("sensor_id", "location"))
    written: list[str] = []

    def write_epoch(df: DataFrame, epoch_id: int) -> None:
        write_id = epoch_write_id(ts, "latest", checkpoint, epoch_id)
        if write_id in (ts.manifest(LATEST) or {}).get("writes", []):
            return  # repeated after its state was published
        before = current_latest(ts)
        arrived = newest(df.select("sensor_type", "sensor_id", "timestamp", "id", "value")).join(sensors, "sensor_id")
        changes = newest(before.unionByName(arrived)).select(*before.columns).subtract(before)
        months = ts.write(LATEST_CHANGES, changes, write_id)
        changes = ts.read_unpublished(LATEST_CHANGES, months, LATEST_SCHEMA)
        ts.commit(LATEST_CHANGES, write_id, months, part_of=LATEST)
        ts.write_snapshot(LATEST, newest(before.unionByName(changes)), write_id)
        written.append(f"{ts.path}/{LATEST}/data/{write_id}")
        if len(written) > 2:  # readers may still be at the state before
            ts.fs.delete(written.pop(0))

    rows = stored_reading_stream(spark, root, paths, max_files_per_trigger)
    run_to_end(rows.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint), f"latest_state_{abs(hash(ts.path)) % 10**8}")
    return current_latest(ts)


def current_latest(ts: TableStore) -> DataFrame:
    return ts.read(LATEST, LATEST_SCHEMA)
