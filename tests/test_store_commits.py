"""Ingests lose and repeat nothing when their input grows, a run breaks off, or several jobs share a store."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casatel.functions.jsonval import parse_object
from casatel.functions.timefmt import parse_iso_timestamp
from casatel.plans import ingest as PI
from casatel.sources.schemas import TABLE_SCHEMAS
from casatel.sources.store import TableStore
from casatel.streaming import ingest as SI
from tests.compare import spark_rows

STORED = ("temperature_readings", "humidity_readings", "motion_events")


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="casatel-commits-")


def stored(spark, path):
    """Stored rows without their store time, which differs between runs."""
    return {t: spark_rows(TableStore(spark, path).read(t, TABLE_SCHEMAS[t]).drop("created_at")) for t in STORED}


class BrokenOff(Exception):
    pass


def break_at(monkeypatch, table):
    append = TableStore.append

    def broken(self, name, *args, **kwargs):
        if name == table:
            raise BrokenOff(name)
        return append(self, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "append", broken)


def test_grown_input_and_broken_runs(spark, sf0001, monkeypatch):
    root, store, whole = new_folder(), new_folder(), new_folder()
    batches = spark.read.parquet(f"{sf0001}/reading_batches.parquet")
    os.symlink(f"{sf0001}/sensors.parquet", f"{root}/sensors.parquet")
    batches.where("batch_id % 2 = 0").write.parquet(f"{root}/reading_batches.parquet")
    PI.ingest_reading_batches(spark, root, store)
    batches.where("batch_id % 2 = 1").write.mode("append").parquet(f"{root}/reading_batches.parquet")
    for table in ("humidity_readings", PI.QUARANTINE, PI.BATCH_LOG):
        with monkeypatch.context() as patch:
            break_at(patch, table)
            with pytest.raises(BrokenOff):
                PI.ingest_reading_batches(spark, root, store)
    grown = PI.ingest_reading_batches(spark, root, store, as_of="2025-02-02 00:00:00")
    expected = PI.ingest_reading_batches(spark, sf0001, whole)
    assert grown.count() == expected.count()
    assert stored(spark, store) == stored(spark, whole)
    assert TableStore(spark, store).read(PI.QUARANTINE, spark.createDataFrame([], "record_key string").schema).count() == expected.where("outcome = 'quarantined'").count()


def test_stream_restarts_after_a_crash_in_a_shared_store(spark, sf0001, monkeypatch):
    store, whole = new_folder(), new_folder()
    with monkeypatch.context() as patch:
        break_at(patch, PI.QUARANTINE)
        with pytest.raises(Exception, match="BrokenOff"):
            SI.stream_ingest_reading_batches(spark, sf0001, store)
    readings = SI.stream_ingest_reading_batches(spark, sf0001, store)
    messages = SI.stream_ingest_messages(spark, sf0001, store)
    assert readings.count() == PI.ingest_reading_batches(spark, sf0001, whole).count()
    assert messages.count() == PI.ingest_messages(spark, sf0001, whole).count()
    assert stored(spark, store) == stored(spark, whole)


def test_text_after_the_object_or_the_timestamp_is_refused(spark):
    texts = [('{"a": 1}', True), (' {"a": {"b": [1]}} \n', True), ('{"a": 1} junk', False), ('{"a":1}{"a":1}', False), ('{"a":1}]', False), ('{"a":1},{"a":1}', False), ('{"a":1},"~ end of the record ~"', False), ('{"a":1},"~ end of the record ~"] junk', False), ("[1]", False), ("", False), (None, False)]
    rows = spark.createDataFrame(texts, "text string, valid boolean").select("text", "valid", parse_object(F.col("text")).isNotNull().alias("parsed")).collect()
    assert [r.text for r in rows if r.parsed != r.valid] == []
    times = spark.createDataFrame([("2024-11-03T10:00:00Z",), ("2024-11-03T10:00:00Z\n",)], "t string").select(parse_iso_timestamp(F.col("t")).alias("t")).collect()
    assert times[0].t is not None and times[1].t is None
