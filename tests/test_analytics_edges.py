"""Edge cases of the analytics operators on small frames built here."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from casatel.operators import analytics as A
from casatel.operators import quality as Q
from casatel.operators import state as S
from casatel.sources.schemas import MOTION_EVENTS, SENSORS, VALUE_READINGS

T0 = dt.datetime(2025, 1, 15, 10, 0, 0)


def readings(spark, values, sensor="temp_sensor_1", start=T0, step=dt.timedelta(minutes=-1), first_id=1):
    rows = [(first_id + i, sensor, decimal.Decimal(str(v)), start + step * i, start) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, VALUE_READINGS)


def empty(spark, schema=VALUE_READINGS):
    return spark.createDataFrame([], schema)


def test_window_stats_example(spark):
    temp = readings(spark, [20.5, 21.0, 22.5, 21.5, 20.0])
    r = A.window_stats(temp, empty(spark), T0 + dt.timedelta(seconds=1), 5).collect()[0]
    assert (r.min_value, r.max_value, r.row_count) == (20.0, 22.5, 5)
    assert r.avg_value == pytest.approx(21.1)
    assert r.std_dev == pytest.approx(0.961769, abs=1e-6)


def test_window_bounds_half_open(spark):
    as_of = dt.datetime(2025, 1, 15, 10, 5)
    temp = readings(spark, [20.0, 25.0], start=as_of, step=dt.timedelta(minutes=-5))  # at as_of, at the start
    r = A.window_stats(temp, empty(spark), as_of, 5).collect()
    assert len(r) == 1 and r[0].row_count == 1 and r[0].min_value == 25.0 and r[0].std_dev == 0.0


def test_exact_mean_and_rounding(spark):
    vals = [20.01] * 10000 + [20.00] * 10001
    temp = readings(spark, vals, step=dt.timedelta(microseconds=-1))
    metrics = {r.metric_name: r.value for r in A.sensor_analytics(
        temp, empty(spark), empty(spark, MOTION_EVENTS), T0 + dt.timedelta(seconds=1), 5).collect()}
    assert metrics["temp_avg"] == decimal.Decimal("20.00")
    halves = readings(spark, [2.675, 2.675], step=dt.timedelta(seconds=-1))
    m = {r.metric_name: r.value for r in A.sensor_analytics(
        halves, empty(spark), empty(spark, MOTION_EVENTS), T0 + dt.timedelta(seconds=1), 5).collect()}
    assert m["temp_avg"] == decimal.Decimal("2.68") and m["temp_std"] == decimal.Decimal("0.00")


def test_monthly_average_ramp(spark):
    start = dt.datetime(2024, 12, 1)
    days = 31 + 31 + 28
    temp = readings(spark, [20 + (d % 10) for d in range(days)], start=start, step=dt.timedelta(days=1))
    got = [(r.month.month, round(r.avg_temp, 6)) for r in A.monthly_average(temp, "2024-12-01", "2025-03-01").collect()]
    assert got == [(12, 24.354839), (1, 24.387097), (2, 24.785714)]


def test_hourly_trends_future_range_is_empty(spark, sf001):
    from casatel.sources.tables import Tables
    t = Tables(spark, sf001)
    assert A.hourly_value_trends(t.temperature_readings, t.humidity_readings, "2026-02-01 00:00:00", 1).count() == 0
    assert A.hourly_motion_trends(t.motion_events, "2026-02-01 00:00:00", 1).count() == 0


def test_activity_summary_unweighted(spark):
    # One location: 1 of 1 active in one hour, 0 of 9 in the next.
    rows = [(1, "motion_sensor_1", True, T0, T0)] + [
        (2 + i, "motion_sensor_1", False, T0 + dt.timedelta(hours=1, minutes=i), T0) for i in range(9)
    ]
    motion = spark.createDataFrame(rows, MOTION_EVENTS)
    sensors = spark.createDataFrame([("motion_sensor_1", "motion", "Kitchen", "active", None, None, None)], SENSORS)
    trends = A.location_motion_trends(motion, sensors, T0 - dt.timedelta(hours=1), 24)
    r = A.activity_summary(trends).collect()[0]
    assert (r.avg_rate, r.max_rate, r.min_rate) == (50.0, 100.0, 0.0)
    heat = {x.hour_label: x.activity_rate for x in A.activity_heatmap(trends).collect()}
    assert len(heat) == 24 and heat["10:00"] == 100.0 and heat["11:00"] == 0.0 and heat["00:00"] == 0.0


def test_pandas_style_rounding(spark):
    from casatel.functions.numeric import round2_half_even
    df = spark.createDataFrame([(1.015,), (2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round2_half_even(F.col("x"))).collect()] == [1.01, 2.68, 0.12]


def test_latest_ties_take_greater_id(spark):
    temp = spark.createDataFrame([
        (5, "temp_sensor_1", decimal.Decimal("20.00"), T0, T0),
        (9, "temp_sensor_1", decimal.Decimal("21.00"), T0, T0),
        (3, "temp_sensor_1", decimal.Decimal("22.00"), T0 - dt.timedelta(seconds=1), T0),
        (4, None, decimal.Decimal("23.00"), T0 + dt.timedelta(days=1), T0),
    ], VALUE_READINGS)
    sensors = spark.createDataFrame([("temp_sensor_1", "temperature", "Kitchen", "active", None, None, None)], SENSORS)
    r = S.latest_readings(temp, empty(spark), empty(spark, MOTION_EVENTS), sensors).collect()
    assert [(x.sensor_id, x.id, x.value) for x in r] == [("temp_sensor_1", 9, 21.0)]


def test_gauge_band_edges(spark):
    latest = spark.createDataFrame(
        [("temperature", f"t{i}", i, v, None, None) for i, v in enumerate([19.94, 19.95, 24.89, 24.9, 28.0, 28.01])]
        + [("humidity", "h1", 10, 65.0, None, None), ("humidity", "h2", 11, 43.2, None, None)],
        "sensor_type string, sensor_id string, id long, value double, timestamp timestamp, location string",
    )
    got = {r.sensor_id: (r.band, r.over_threshold) for r in S.gauge_bands(latest).collect()}
    assert got == {"t0": ("low", False), "t1": ("medium", False), "t2": ("medium", False), "t3": ("high", False),
                   "t4": ("high", False), "t5": ("high", True), "h1": ("high", False), "h2": ("medium", False)}


def test_quality_rates_divide_by_valid_count(spark):
    v = spark.createDataFrame(
        [("temperature", None, None), ("temperature", "Value out of range [15.0, 30.0]", None),
         ("temperature", "Value out of range [15.0, 30.0]", None)],
        "sensor_type string, error string, decode_error string",
    )
    counters = Q.quality_counters(v)
    assert {r.sensor_type: r.total_readings for r in counters.collect()} == {"temperature": 1, "humidity": 0, "motion": 0}
    rep = Q.quality_report(counters).collect()
    assert [(r.sensor_type, r.error_rate) for r in rep] == [("temperature", 200.0)]
