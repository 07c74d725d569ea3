"""Streams over inputs split into several files equal the batch jobs, also
after a stop and a restart from the checkpoint."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from casatel.plans import analytics as PA
from casatel.plans import ingest as PI
from casatel.plans import monitoring as PM
from casatel.plans import quality as PQ
from casatel.sources.store import NO_MONTH, TableStore
from casatel.sources.schemas import TABLE_SCHEMAS
from casatel.streaming import alerts as SAL
from casatel.streaming import analytics as SA
from casatel.streaming import ingest as SI
from tests.compare import assert_same_rows, spark_rows


def split_files(src: str, parts: int, folder: str, first: int = 0, count: int | None = None):
    """Write row ranges of a parquet file as separate files, oldest first."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    last = parts if count is None else first + count
    for i in range(first, last):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.02)
    return folder


def _work():
    return tempfile.mkdtemp(prefix="casatel-stream-")


def _store_rows(spark, path, table):
    return spark_rows(TableStore(spark, path).read(table, TABLE_SCHEMAS[table]))


def test_stream_ingest_equals_batch_with_restart(spark, sf0001):
    work = _work()
    src = os.path.join(work, "in")
    split_files(f"{sf0001}/reading_batches.parquet", 5, src, 0, 2)
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    SI.stream_ingest_reading_batches(spark, sf0001, store, source_path=src, checkpoint=ckpt, max_files_per_trigger=1)
    split_files(f"{sf0001}/reading_batches.parquet", 5, src, 2, 3)
    got = SI.stream_ingest_reading_batches(spark, sf0001, store, source_path=src, checkpoint=ckpt,
                                           max_files_per_trigger=1)
    batch_store = os.path.join(work, "batch")
    expected = PI.ingest_reading_batches(spark, sf0001, batch_store)
    assert_same_rows(spark_rows(got), spark_rows(expected))
    for table in ("temperature_readings", "humidity_readings", "motion_events"):
        assert _store_rows(spark, store, table) == _store_rows(spark, batch_store, table)
    # A rerun of the finished stream writes nothing more.
    again = SI.stream_ingest_reading_batches(spark, sf0001, store, source_path=src, checkpoint=ckpt)
    assert again.count() == expected.count()


def test_batch_ingest_rerun_is_idempotent(spark, sf0001):
    store = os.path.join(_work(), "store")
    first = spark_rows(PI.ingest_reading_batches(spark, sf0001, store))
    rows1 = _store_rows(spark, store, "temperature_readings")
    second = spark_rows(PI.ingest_reading_batches(spark, sf0001, store, write_id="another-run"))
    assert first == second
    assert _store_rows(spark, store, "temperature_readings") == rows1


def test_stream_messages_equal_batch(spark, sf0001):
    work = _work()
    src = split_files(f"{sf0001}/sensor_messages.parquet", 4, os.path.join(work, "in"))
    store = os.path.join(work, "store")
    got = SI.stream_ingest_messages(spark, sf0001, store, source_path=src, max_files_per_trigger=1)
    batch_store = os.path.join(work, "batch")
    expected = PI.ingest_messages(spark, sf0001, batch_store)
    assert_same_rows(spark_rows(got), spark_rows(expected))
    pts = PI.read_points(TableStore(spark, store)).select(
        "topic", "partition", "offset", "measurement", "value_num", "value_bool", "time")
    exp_pts = PI.timeseries_points(spark, sf0001).select(
        "topic", "partition", "offset", "measurement", "value_num", "value_bool", "time")
    assert spark_rows(pts) == spark_rows(exp_pts)


def test_stream_quality_counters_equal_batch(spark, sf0001):
    work = _work()
    src = split_files(f"{sf0001}/reading_batches.parquet", 4, os.path.join(work, "in"))
    got = SA.stream_quality_counters(spark, sf0001, os.path.join(work, "s"), source_path=src, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(PQ.quality_counters(spark, sf0001))
    # All readings once more, as files that the stream has not seen: none counts again.
    split_files(f"{sf0001}/reading_batches.parquet", 2, os.path.join(work, "again"))
    for name in os.listdir(os.path.join(work, "again")):
        os.rename(os.path.join(work, "again", name), os.path.join(src, f"again-{name}"))
    again = SA.stream_quality_counters(spark, sf0001, os.path.join(work, "s"), source_path=src, max_files_per_trigger=1)
    assert spark_rows(again) == spark_rows(PQ.quality_counters(spark, sf0001))


def test_copies_are_looked_up_in_the_months_of_the_input_only(spark, sf0001, monkeypatch):
    store = os.path.join(_work(), "store")
    PI.ingest_reading_batches(spark, sf0001, store)
    asked, read = [], TableStore.read

    def noted(self, table, schema, months=None):
        if table == PI.READING_OUTCOMES:
            asked.append(months)
        return read(self, table, schema, months)

    monkeypatch.setattr(TableStore, "read", noted)
    root = _work()
    os.symlink(f"{sf0001}/sensors.parquet", f"{root}/sensors.parquet")
    spark.read.parquet(f"{sf0001}/reading_batches.parquet").orderBy("received_at").limit(5).write.parquet(f"{root}/reading_batches.parquet")
    PI.run_reading_ingest(spark, root, store)
    assert asked and all(len(set(months) - {NO_MONTH}) == 1 for months in asked)


def test_stream_latest_state_equals_batch(spark, sf0001):
    work = _work()
    paths = {t: split_files(f"{sf0001}/{t}.parquet", 3, os.path.join(work, t))
             for t in ("temperature_readings", "humidity_readings", "motion_events")}
    store = os.path.join(work, "s")
    got = SA.stream_latest_state(spark, sf0001, store, paths=paths, max_files_per_trigger=1)
    expected = spark_rows(PA.latest_readings(spark, sf0001).select(*got.columns))
    assert spark_rows(got) == expected
    # The changes of all micro-batches lead to the same state, and a finished stream changes nothing.
    changes = TableStore(spark, store).read(SA.LATEST_CHANGES, got.schema)
    assert changes.count() > got.count() and spark_rows(SA.newest(changes).select(*got.columns)) == expected
    assert spark_rows(SA.stream_latest_state(spark, sf0001, store, paths=paths)) == expected


def test_latest_state_without_readings_is_empty(spark):
    root = _work()
    for table in ("temperature_readings", "humidity_readings", "motion_events", "sensors"):
        spark.createDataFrame([], TABLE_SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")
    assert SA.stream_latest_state(spark, root).count() == 0


def test_stream_windows_single_batch_equal_closed_batch_windows(spark, sf0001):
    from pyspark.sql import functions as F
    got = SA.stream_window_analytics(spark, sf0001, os.path.join(_work(), "s"))
    allw = PA.tumbling_window_analytics(spark, sf0001)
    tables = [spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("temperature_readings", "humidity_readings", "motion_events")]
    max_ts = max(t.agg(F.max("timestamp")).first()[0] for t in tables)
    import datetime as dt
    closed = allw.where(F.col("window_end") <= F.lit(max_ts - dt.timedelta(hours=1)))
    assert_same_rows(spark_rows(got), spark_rows(closed))


def test_stream_sustained_alerts_report_each_run_once(spark, sf001):
    work = _work()
    src = split_files(f"{sf001}/temperature_readings.parquet", 6, os.path.join(work, "in"))
    store, ckpt = os.path.join(work, "s"), os.path.join(work, "c")
    got = spark_rows(SAL.stream_sustained_alerts(spark, sf001, store, source_path=src, checkpoint=ckpt,
                                                 max_files_per_trigger=1))
    expected = spark_rows(PM.sustained_alerts(spark, sf001))
    assert len(got) == len(set(got))
    assert set(got) <= set(expected)
    assert len(got) >= len(expected) - 1
