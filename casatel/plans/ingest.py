"""Batch ingest jobs of the two raw inputs, and the views derived from them.

ingest_reading_batches: raw JSON batch readings -> verdict per reading ->
  the three stored tables (by month), the quarantine, and a batch log.
ingest_messages: broker dump -> verdict per message -> the stored tables,
  time-series points (by measurement and date) and the quarantine.

The verdict frame is written once per run and read back, so the decode work
is done once and the lineage of the later writes starts at stored files.
Each run has a write id, and its rows count once its verdicts are published.
Records that another run over overlapping input already took are anti-joined
out, so reruns, restarts and runs at the same time store nothing twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.functions.numeric import exact_mean
from casatel.functions.timefmt import minus_hours
from casatel.operators import ingest as I
from casatel.operators.decode import distinct_decoded
from casatel.operators.registry import with_location
from casatel.session import configure, new_work_dir
from casatel.sources.schemas import BATCH_LOG_SCHEMA
from casatel.sources.store import NO_MONTH, TableStore, months_of
from casatel.sources.tables import Tables

READING_OUTCOMES = "reading_outcomes"
MESSAGE_OUTCOMES = "message_outcomes"
QUARANTINE = "quarantine"
BATCH_LOG = "batch_log"
POINTS = "timeseries_points"
# The two ingest jobs; their write ids start with these.
READINGS, MESSAGES = "readings", "messages"


def new_write_id(job: str, label: str | None = None) -> str:
    """A write id of its own for every run: which records are new is told by their keys, never by the id."""
    return "-".join(x for x in (job, label, uuid.uuid4().hex[:16]) if x)


def _new_only(store: TableStore, table: str, rows: DataFrame, keys: list[str], months: list[str]) -> DataFrame:
    """Drop records that a finished run already took."""
    if not store.has_table(table):
        return rows
    seen = store.read(table, rows.schema, months).select(*keys)
    return rows.join(seen, keys, "left_anti")


def store_new(store: TableStore, table: str, rows: DataFrame, keys: list[str], ts_col: str, months: list[str], write_id: str, write_rest) -> DataFrame:
    """Write those of `rows` whose keys `table` lacks, and everything derived from them; returns them as stored.

    Copies of a record have the same time, so they are looked up in the `months` of the input only, however long
    the table's history is. The rows are published last, and only then does what `write_rest` wrote as a part of them
    count. If a run breaks off before, the next one handles its records again. If another run took some of the records
    in the meantime, all is written anew without these. So none is lost or stored twice."""
    months = [*months, NO_MONTH]
    while True:
        attempt, since = f"{write_id}-{uuid.uuid4().hex[:8]}", store.version(table)
        written = store.write(table, _new_only(store, table, rows, keys, months), attempt, ts_col)
        new = store.read_unpublished(table, written, rows.schema)
        write_rest(new, attempt)
        while (now := store.version(table)) == since or _new_only(store, table, new, keys, months).count() == new.count():
            if store.commit(table, attempt, written, version=now):
                return new


def store_verdicts(store: TableStore, verdicts: DataFrame, months: list[str], write_id: str, job: str, write_rest) -> DataFrame:
    """Write one run's new verdicts with their stored and quarantined rows; `months` are those of the raw input."""
    outcome_table, ts_col, keys = {
        READINGS: (READING_OUTCOMES, "received_at", ["batch_id", "position"]),
        MESSAGES: (MESSAGE_OUTCOMES, "broker_time", ["topic", "partition", "offset"]),
    }[job]
    source = "reading_batches" if job == READINGS else "sensor_messages"

    def write_derived(outcomes: DataFrame, attempt: str) -> None:
        for table in K.STORED_TABLES:
            store.append(table, I.stored_rows(outcomes, table), attempt, part_of=outcome_table)
        store.append(QUARANTINE, I.quarantine_rows(outcomes, source), attempt, ts_col="received_at", part_of=outcome_table)
        write_rest(outcomes, attempt)

    return store_new(store, outcome_table, verdicts, keys, ts_col, months, write_id, write_derived)


def store_reading_verdicts(store: TableStore, verdicts: DataFrame, months: list[str], write_id: str) -> DataFrame:
    """Write one run's reading verdicts, stored rows, quarantine and batch log."""
    started = time.time()

    def log(outcomes: DataFrame, attempt: str) -> None:
        store.append(BATCH_LOG, batch_log_rows(outcomes, time.time() - started), attempt, ts_col="received_at", part_of=READING_OUTCOMES)

    return store_verdicts(store, verdicts, months, write_id, READINGS, log)


def batch_log_rows(outcomes: DataFrame, elapsed_seconds: float) -> DataFrame:
    """One row per batch: size, stored, errors and its share of the run's time.

    A Spark job works on all batches at once, so each batch is given the run's
    elapsed time in proportion to its size (the total is one scalar count).
    """
    total = max(outcomes.count(), 1)
    per_batch = outcomes.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("batch_size"),
        F.count_if(F.col("outcome") != I.QUARANTINED).alias("stored_count"),
    )
    share = float(max(elapsed_seconds, 0.0)) / total
    return per_batch.select(
        "batch_id", "received_at", "batch_size", "stored_count",
        (F.col("batch_size") - F.col("stored_count")).alias("error_count"),
        (F.col("batch_size") * F.lit(share)).alias("processing_time"),
    )


BATCH_LOG_COLUMNS = ("batch_id", "received_at", "batch_size", "stored_count", "error_count", "processing_time")


def store_message_verdicts(store: TableStore, verdicts: DataFrame, months: list[str], write_id: str) -> DataFrame:
    """Write one run's message verdicts, stored rows, points and quarantine."""
    return store_verdicts(store, verdicts, months, write_id, MESSAGES, lambda outcomes, attempt: write_points(store, I.timeseries_points(outcomes), attempt))


def points_dir(store: TableStore) -> str:
    return f"{store.path}/{POINTS}"


def write_points(store: TableStore, points: DataFrame, write_id: str) -> None:
    """Points partitioned by write, measurement and date; rewriting a write id
    replaces only that write's partitions (dynamic partition overwrite).

    Rows are range-partitioned on (measurement, date, time) first, so each
    task writes a contiguous slice: a (measurement, date) folder gets one or
    two files instead of one per task, and a busy day is still split by time
    over several tasks.
    """
    out = points.repartitionByRange(F.col("measurement"), F.col("date"), F.col("time")).withColumn(
        "write", F.lit(write_id)
    )
    out.write.mode("overwrite").partitionBy("write", "measurement", "date").parquet(points_dir(store))


def read_points(store: TableStore) -> DataFrame:
    """The points of all finished message ingests."""
    finished = (store.manifest(MESSAGE_OUTCOMES) or {}).get("writes", [])
    return store.spark.read.parquet(points_dir(store)).where(F.col("write").isin(finished)).drop("write")


# -- jobs ------------------------------------------------------------------

def run_reading_ingest(spark: SparkSession, root: str, store: str | None = None, as_of=K.DEFAULT_AS_OF,
                       write_id: str | None = None) -> TableStore:
    configure(spark)
    ts = TableStore(spark, store or new_work_dir(spark, "ingest-batches"))
    t = Tables(spark, root)
    verdicts = I.reading_verdicts(t.reading_batches, t.sensors, as_of)
    store_reading_verdicts(ts, verdicts, months_of(t.reading_batches, "received_at"), new_write_id(READINGS, write_id))
    return ts


def ingest_reading_batches(spark: SparkSession, root: str, store: str | None = None, as_of=K.DEFAULT_AS_OF,
                           write_id: str | None = None) -> DataFrame:
    """Run the batch ingest into `store` and return one outcome row per reading."""
    ts = run_reading_ingest(spark, root, store, as_of, write_id)
    return reading_outcomes(ts)


def reading_outcomes(ts: TableStore) -> DataFrame:
    schema = _reading_schema(ts.spark)
    return ts.read(READING_OUTCOMES, schema).select(*I.READING_OUTCOME_COLUMNS)


def _reading_schema(spark: SparkSession):
    from casatel.sources.schemas import READING_BATCHES, SENSORS
    empty_b = spark.createDataFrame([], READING_BATCHES)
    empty_s = spark.createDataFrame([], SENSORS)
    return I.reading_verdicts(empty_b, empty_s).schema


def _message_schema(spark: SparkSession):
    from casatel.sources.schemas import SENSOR_MESSAGES, SENSORS
    empty_m = spark.createDataFrame([], SENSOR_MESSAGES)
    empty_s = spark.createDataFrame([], SENSORS)
    return I.message_verdicts(empty_m, empty_s).schema


def batch_log(spark: SparkSession, root: str, store: str | None = None, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """Run the batch ingest and return its batch log."""
    ts = run_reading_ingest(spark, root, store, as_of)
    return read_batch_log(ts)


def read_batch_log(ts: TableStore) -> DataFrame:
    return ts.read(BATCH_LOG, BATCH_LOG_SCHEMA).select(*BATCH_LOG_COLUMNS)


def run_message_ingest(spark: SparkSession, root: str, store: str | None = None, as_of=K.DEFAULT_AS_OF,
                       write_id: str | None = None) -> TableStore:
    configure(spark)
    ts = TableStore(spark, store or new_work_dir(spark, "ingest-messages"))
    t = Tables(spark, root)
    verdicts = I.message_verdicts(t.sensor_messages, t.sensors, as_of)
    store_message_verdicts(ts, verdicts, months_of(t.sensor_messages), new_write_id(MESSAGES, write_id))
    return ts


def ingest_messages(spark: SparkSession, root: str, store: str | None = None, as_of=K.DEFAULT_AS_OF,
                    write_id: str | None = None) -> DataFrame:
    """Run the message ingest into `store` and return one outcome row per message."""
    ts = run_message_ingest(spark, root, store, as_of, write_id)
    return message_outcomes(ts)


def message_outcomes(ts: TableStore) -> DataFrame:
    return ts.read(MESSAGE_OUTCOMES, _message_schema(ts.spark)).select(*I.MESSAGE_OUTCOME_COLUMNS)


# -- lazy views of the verdicts (no writes) ---------------------------------

def assign_ids(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """Stable ids and store times of the readings the batch ingest stores."""
    t = Tables(spark, root)
    v = I.reading_verdicts(t.reading_batches, t.sensors, as_of)
    return v.where(F.col("id").isNotNull()).select("batch_id", "position", "target_table", "id", "created_at")


def timeseries_points(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Write the points of all messages, partitioned by measurement and date, and return them as stored."""
    configure(spark)
    t, ts = Tables(spark, root), TableStore(spark, store or new_work_dir(spark, "points"))
    points, write_id = I.timeseries_points(I.message_verdicts(t.sensor_messages, t.sensors, as_of)), new_write_id("points")
    write_points(ts, points, write_id)
    written = spark.read.schema(points.schema.add("write", "string")).parquet(points_dir(ts))
    return written.where(F.col("write") == write_id).select(*points.columns)


def quarantine_summary(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """Quarantined records per source, reason and day; reading copies are
    dropped after decoding, on the columns the summary needs."""
    t = Tables(spark, root)
    readings = I.reading_verdicts(t.reading_batches, t.sensors, as_of, dedupe=False)
    rejected = distinct_decoded(
        readings.where(F.col("outcome") == I.QUARANTINED), ["batch_id", "position", "received_at", "error", "outcome"]
    )
    return I.quarantine_summary(rejected, I.message_verdicts(t.sensor_messages, t.sensors, as_of))


def room_hourly_temperature(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Each sensor's hourly temperature with its room, since as_of - hours,
    from the raw readings the batch ingest would store as temperature."""
    t = Tables(spark, root)
    v = I.reading_verdicts(t.reading_batches, t.sensors, as_of, dedupe=False)
    since = minus_hours(as_of, hours)
    rows = v.where((F.col("target_table") == "temperature_readings") & (F.col("timestamp") >= since))
    # Copies of a reading are identical, so they are dropped here, on the few
    # columns kept and after the time filter, rather than on all raw bodies.
    rows = distinct_decoded(rows, ["batch_id", "position", "sensor_id", "timestamp", "stored_value"])
    temp = rows.select("sensor_id", "timestamp", F.col("stored_value").cast("decimal(5,2)").alias("value"))
    agg = temp.groupBy("sensor_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum((F.col("value") * 100).cast("long")).alias("_s"), F.count(F.lit(1)).alias("_n"),
        F.min("value").cast("double").alias("min_value"), F.max("value").cast("double").alias("max_value"),
    )
    agg = agg.withColumn("avg_value", exact_mean(F.col("_s"), F.col("_n")))
    out = with_location(agg, t.sensors)
    return out.select("sensor_id", "location", "hour", "avg_value", "min_value", "max_value")
