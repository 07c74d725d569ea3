"""Read-only analytics jobs over the stored reading tables.

Each reads the tables under `root`, or with `store` what that store holds after its ingests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casatel import constants as K
from casatel.functions.timefmt import minus_hours, minus_minutes, ts_lit
from casatel.operators import analytics as A
from casatel.operators import reports as R
from casatel.operators import state as S
from casatel.sources.tables import Tables

DEC_2024 = "2024-12-01 00:00:00"
JAN_2025 = "2025-01-01 00:00:00"
FEB_2025 = "2025-02-01 00:00:00"
MAR_2025 = "2025-03-01 00:00:00"


def _between(spark: SparkSession, root: str, store: str | None, start, end) -> Tables:
    return Tables(spark, root, store, since=ts_lit(start), until=None if end is None else ts_lit(end))


def _window(spark: SparkSession, root: str, store: str | None, as_of, window_minutes: float) -> Tables:
    return Tables(spark, root, store, since=minus_minutes(as_of, window_minutes), until=ts_lit(as_of))


def window_stats(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, window_minutes: float = 5, store: str | None = None) -> DataFrame:
    t = _window(spark, root, store, as_of, window_minutes)
    return A.window_stats(t.temperature_readings, t.humidity_readings, as_of, window_minutes)


def motion_rate(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, window_minutes: float = 5, store: str | None = None) -> DataFrame:
    return A.motion_rate(_window(spark, root, store, as_of, window_minutes).motion_events, as_of, window_minutes)


def sensor_analytics(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, window_minutes: float = 5, store: str | None = None) -> DataFrame:
    t = _window(spark, root, store, as_of, window_minutes)
    return A.sensor_analytics(t.temperature_readings, t.humidity_readings, t.motion_events, as_of, window_minutes)


def tumbling_window_analytics(spark: SparkSession, root: str, size_minutes: int = 5, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store)
    return A.tumbling_window_analytics(t.temperature_readings, t.humidity_readings, t.motion_events, size_minutes)


def hourly_value_trends(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, hours: float = 24, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store, since=minus_hours(as_of, hours))
    return A.hourly_value_trends(t.temperature_readings, t.humidity_readings, as_of, hours)


def hourly_motion_trends(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, hours: float = 24, store: str | None = None) -> DataFrame:
    return A.hourly_motion_trends(Tables(spark, root, store, since=minus_hours(as_of, hours)).motion_events, as_of, hours)


def location_value_trends(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, hours: float = 24, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store, since=minus_hours(as_of, hours))
    return A.location_value_trends(t.temperature_readings, t.humidity_readings, t.sensors, as_of, hours)


def location_motion_trends(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, hours: float = 24, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store, since=minus_hours(as_of, hours))
    return A.location_motion_trends(t.motion_events, t.sensors, as_of, hours)


def activity_heatmap(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, hours: float = 24, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store, since=minus_hours(as_of, hours))
    return A.activity_heatmap(A.motion_by_location(t.motion_events, t.sensors, as_of, hours))


def activity_summary(spark: SparkSession, root: str, as_of=K.DEFAULT_AS_OF, hours: float = 24, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store, since=minus_hours(as_of, hours))
    return A.activity_summary(A.motion_by_location(t.motion_events, t.sensors, as_of, hours))


def range_average(spark: SparkSession, root: str, start=DEC_2024, end=JAN_2025,
                  table: str = "temperature_readings", store: str | None = None) -> DataFrame:
    return A.range_average(_between(spark, root, store, start, end).get(table), start, end)


def monthly_average(spark: SparkSession, root: str, start=DEC_2024, end=MAR_2025,
                    table: str = "temperature_readings", store: str | None = None) -> DataFrame:
    return A.monthly_average(_between(spark, root, store, start, end).get(table), start, end)


def daily_average(spark: SparkSession, root: str, sensor_id: str = "temp_sensor_1", start=JAN_2025,
                  end=FEB_2025, table: str = "temperature_readings", store: str | None = None) -> DataFrame:
    return A.daily_average(_between(spark, root, store, start, end).get(table), sensor_id, start, end)


def fleet_hourly_average(spark: SparkSession, root: str, table: str = "temperature_readings", store: str | None = None) -> DataFrame:
    return A.fleet_hourly_average(Tables(spark, root, store).get(table))


def latest_readings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store)
    return S.latest_readings(t.temperature_readings, t.humidity_readings, t.motion_events, t.sensors)


def gauge_bands(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return S.gauge_bands(latest_readings(spark, root, store))


def motion_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return S.motion_status(latest_readings(spark, root, store))


def status_overview(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return S.status_overview(latest_readings(spark, root, store))


def sensor_data(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store)
    return R.sensor_data(t.temperature_readings, t.humidity_readings, t.motion_events, t.sensors)


def aggregated_metrics(spark: SparkSession, root: str, bucket_minutes: int = 5, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store)
    return R.aggregated_metrics(t.temperature_readings, t.humidity_readings, t.motion_events, t.sensors, bucket_minutes)


def threshold_alerts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store)
    return R.threshold_alerts(t.temperature_readings, t.humidity_readings)


def row_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root, store)
    return R.row_counts({name: t.get(name) for name in K.STORED_TABLES})


def time_range(spark: SparkSession, root: str, table: str = "temperature_readings", start=DEC_2024,
               end=JAN_2025, store: str | None = None) -> DataFrame:
    return R.time_range(_between(spark, root, store, start, end).get(table), start, end)


def sensor_lookback(spark: SparkSession, root: str, sensor_id: str = "temp_sensor_1", as_of=K.DEFAULT_AS_OF,
                    hours: float = 24, table: str = "temperature_readings", store: str | None = None) -> DataFrame:
    return R.sensor_lookback(Tables(spark, root, store, since=minus_hours(as_of, hours)).get(table), sensor_id, as_of, hours)


def point_lookup(spark: SparkSession, root: str, table: str = "temperature_readings", ids=(1, 2, 3),
                 ts=None, store: str | None = None) -> DataFrame:
    """Rows by id (default) or, when ts is given, by exact timestamp."""
    if ts is not None:
        ids = None
    return R.point_lookup(Tables(spark, root, store).get(table), ids=ids, ts=ts)
