"""Streams drop rows that arrive below the watermark, and only these. Each file is one micro-batch."""

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest

from casatel.constants import STORED_TABLES
from casatel.operators.alerts import sustained_alerts
from casatel.operators.analytics import tumbling_window_analytics
from casatel.sources.schemas import TABLE_SCHEMAS
from casatel.streaming.alerts import stream_sustained_alerts
from casatel.streaming.analytics import stream_window_analytics
from tests.compare import spark_rows

NOON = dt.datetime(2025, 1, 15, 12)
at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
# Minutes after noon and value. With a delay of 60 minutes, the second file arrives at a watermark of 12:12,
# the third at 12:12 and the fourth at 13:00.
FILES = [
    [(m, "31.00") for m in range(0, 12)] + [(12, "20.00"), (72, "20.00")],
    [(11, "15.00"), (12, "16.00"), (13, "25.00")],
    [(11.99, "40.00"), (14, "24.00"), (120, "21.00")],
    [(59, "35.00"), (60, "22.00"), (61, "23.00"), (300, "20.00")],
]
DROPPED = {(1, 0), (2, 0), (3, 0)}


@pytest.fixture(scope="module")
def arrivals(spark):
    """The folder of arriving files, empty other tables, and the rows that count."""
    root, kept, number = tempfile.mkdtemp(prefix="casatel-late-"), [], 0
    schema = TABLE_SCHEMAS["temperature_readings"]
    for table in STORED_TABLES[1:]:
        spark.createDataFrame([], TABLE_SCHEMAS[table]).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    os.mkdir(f"{root}/temperature_readings.parquet")
    for f, values in enumerate(FILES):
        rows = []
        for i, (minutes, value) in enumerate(values):
            number += 1
            rows.append((number, "a", Decimal(value), at(minutes), NOON))
            kept += [] if (f, i) in DROPPED else [rows[-1]]
        spark.createDataFrame(rows, schema).toPandas().astype({"value": object}).to_parquet(
            f"{root}/temperature_readings.parquet/{f}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True, index=False)
        time.sleep(0.05)
    return root, spark.createDataFrame(kept, schema)


def test_windows_count_all_rows_but_late_ones(spark, arrivals):
    root, kept = arrivals
    empty = [spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in STORED_TABLES[1:]]
    found = stream_window_analytics(spark, root, max_files_per_trigger=1)
    expected = tumbling_window_analytics(kept, *empty).where(f"window_end <= timestamp'{at(240)}'")
    assert spark_rows(found) == spark_rows(expected)


def test_alerts_count_all_rows_but_late_ones(spark, arrivals):
    root, kept = arrivals
    found = spark_rows(stream_sustained_alerts(spark, root, max_files_per_trigger=1))
    assert found == spark_rows(sustained_alerts(kept, 30.0, 5.0)) and len(found) == 1


def test_an_alert_may_span_micro_batches_and_days(spark):
    """One sensor's run over three files and midnight, after a file without rows, and the same run of a sensor that no row ends."""
    folder, schema = tempfile.mkdtemp(prefix="casatel-span-"), TABLE_SCHEMAS["temperature_readings"]
    minutes = range(690, 750, 5)  # from 23:30 to 00:25
    hot = [(i, sensor, Decimal("31.5"), at(m), NOON) for sensor in "ab" for i, m in enumerate(minutes)]
    rest = [(50, "a", Decimal("20"), at(751), NOON), (51, "c", Decimal("20"), at(1200), NOON)]
    for rows in ([], hot[:3] + hot[12:16], hot[3:9] + hot[16:], hot[9:12] + rest):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    found = stream_sustained_alerts(spark, folder, source_path=folder, max_files_per_trigger=1).collect()
    assert [(r.sensor_id, r.readings, r.max_value) for r in found] == [("a", 12, 31.5)]
    assert (found[0].run_end - found[0].run_start).total_seconds() == 55 * 60
