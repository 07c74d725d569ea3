"""Analytics over a store: ingested readings count, and a time filter reads only its months."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casatel.constants import MESSAGE_TOPICS, STORED_TABLES, TYPE_OF_TABLE
from casatel.operators import ingest as I
from casatel.plans import analytics as PA
from casatel.plans.reporting import ingest_and_report
from casatel.sources.tables import Tables


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="casatel-analytics-")


def all_readings(spark, root) -> pd.DataFrame:
    """Given and newly accepted readings, straight from the tables and the ingest verdicts."""
    t, parts = Tables(spark, root), []
    verdicts = [I.reading_verdicts(t.reading_batches, t.sensors), I.message_verdicts(t.sensor_messages, t.sensors)]
    for table in STORED_TABLES:
        value = F.col("detected" if table == "motion_events" else "value").cast("double").alias("value")
        frames = [t.get(table).select("sensor_id", "timestamp", value, F.lit(0).alias("new"))]
        frames += [v.where(F.col("target_table") == table).select("sensor_id", "timestamp", F.col("stored_value").cast("double").alias("value"), F.lit(1).alias("new")) for v in verdicts]
        parts += [f.toPandas().assign(sensor_type=TYPE_OF_TABLE[table]) for f in frames]
    return pd.concat(parts)


@pytest.fixture(scope="module")
def ingested(spark, sf0001):
    """A store after the whole job, and the job's report."""
    store = new_folder()
    return store, ingest_and_report(spark, sf0001, store).toPandas()


def test_report_covers_old_and_new_readings(spark, sf0001, ingested):
    store, report = ingested
    rows = all_readings(spark, sf0001).merge(spark.read.parquet(f"{sf0001}/sensors.parquet").select("sensor_id", "location").toPandas(), on="sensor_id")
    keys = ["sensor_type", "sensor_id", "hour"]
    expected = rows.assign(hour=rows.timestamp.dt.floor("h")).groupby(keys).agg(
        avg_value=("value", "mean"), min_value=("value", "min"), max_value=("value", "max"), row_count=("value", "size"), ingested_rows=("new", "sum")
    ).reset_index()
    found = report.sort_values(keys, ignore_index=True)[list(expected.columns)]
    pd.testing.assert_frame_equal(found, expected.sort_values(keys, ignore_index=True), check_dtype=False)
    assert found.ingested_rows.sum() > 0
    again = ingest_and_report(spark, sf0001, store).toPandas()
    pd.testing.assert_frame_equal(again.sort_values(keys, ignore_index=True), report.sort_values(keys, ignore_index=True))


def test_a_time_filter_reads_only_its_months(spark, sf0001, ingested):
    store, _ = ingested
    read = lambda df: {part for f in df.inputFiles() for part in f.split("/") if part.startswith("month=")}
    assert read(PA.time_range(spark, sf0001, store=store)) == {"month=2024_12"}
    assert read(PA.time_range(spark, sf0001, start="2025-01-31 23:00:00", end=None, store=store)) >= {"month=2025_01"}
    assert "month=2024_12" not in read(PA.hourly_motion_trends(spark, sf0001, store=store))
    rows = PA.time_range(spark, sf0001, store=store)
    assert rows.count() == PA.sensor_data(spark, sf0001, store=store).where("source_table = 'temperature_readings' and timestamp >= '2024-12-01' and timestamp < '2025-01-01'").count() + rows.join(
        spark.read.parquet(f"{sf0001}/sensors.parquet"), "sensor_id", "left_anti").count()


def test_ids_of_readings_and_messages_never_meet(spark):
    readings = [(b, p) for b in (0, 1, 2**43 - 1) for p in (0, 1, 2**20 - 1)]
    messages = [(t, p, o) for t in MESSAGE_TOPICS for p in (0, 11, 2**16 - 1) for o in (0, 1, 2**43)]
    a = spark.createDataFrame(readings, "b long, p int").select(I.reading_id(F.col("b"), F.col("p")).alias("id"))
    b = spark.createDataFrame(messages, "t string, p int, o long").select(I.message_id(F.col("t"), F.col("p"), F.col("o")).alias("id"))
    c = spark.createDataFrame([(-1, 0), (2**50, 3)], "b long, p int").select(I.reading_id(F.col("b"), F.col("p")).alias("id"))
    ids = [r.id for r in a.union(b).union(c).collect()]
    assert len(set(ids)) == len(readings) + len(messages) + 2
