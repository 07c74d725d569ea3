"""Window statistics, trends and averages over the stored reading tables.

Every aggregate is a Spark hash aggregate with a map-side partial step, so a
hot sensor is combined per task before the shuffle. Means are exact: sums are
taken over integer cents and divided once (see casatel.functions.numeric).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.functions.numeric import (
    cents, exact_mean, mean_cents_rounded, rate_rounded, round2_half_away,
)
from casatel.functions.timefmt import bucket_start, minus_hours, minus_minutes, ts_lit
from casatel.operators.registry import with_location

TS = "timestamp"


def in_range(ts: Column, start=None, end=None, strict_start: bool = False) -> Column:
    """start <= ts < end; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((ts > ts_lit(start)) if strict_start else (ts >= ts_lit(start)))
    if end is not None:
        cond = cond & (ts < ts_lit(end))
    return cond


def _value_aggs() -> list[Column]:
    v = F.col("value")
    return [
        F.min(v).cast("double").alias("min_value"),
        F.max(v).cast("double").alias("max_value"),
        F.sum(cents(v)).alias("sum_cents"),
        F.count(F.lit(1)).alias("row_count"),
        F.stddev_samp(v.cast("double")).alias("_std"),
    ]


# -- trailing-window statistics -------------------------------------------

def window_bounds(as_of, window_minutes: float) -> tuple[Column, Column]:
    return minus_minutes(as_of, window_minutes), ts_lit(as_of)


def window_stats_parts(readings: DataFrame, sensor_type: str, as_of, window_minutes: float) -> DataFrame:
    """Per-sensor aggregates of one value table over [as_of - w, as_of), keeping
    the exact cent sum for later rounding."""
    start, end = window_bounds(as_of, window_minutes)
    rows = readings.where((F.col(TS) >= start) & (F.col(TS) < end))
    agg = rows.groupBy("sensor_id").agg(*_value_aggs())
    return agg.select(
        F.lit(sensor_type).alias("sensor_type"), "sensor_id", "min_value", "max_value", "sum_cents",
        exact_mean(F.col("sum_cents"), F.col("row_count")).alias("avg_value"),
        "row_count",
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_dev"),
        start.alias("window_start"), end.alias("window_end"),
    )


WINDOW_STATS_COLUMNS = (
    "sensor_type", "sensor_id", "min_value", "max_value", "avg_value", "row_count",
    "std_dev", "window_start", "window_end",
)


def window_stats(temperature: DataFrame, humidity: DataFrame, as_of=K.DEFAULT_AS_OF,
                 window_minutes: float = 5) -> DataFrame:
    """min, max, exact mean, count and sample std dev per sensor over the trailing window."""
    t = window_stats_parts(temperature, "temperature", as_of, window_minutes)
    h = window_stats_parts(humidity, "humidity", as_of, window_minutes)
    return t.unionByName(h).select(*WINDOW_STATS_COLUMNS)


def motion_rate(motion: DataFrame, as_of=K.DEFAULT_AS_OF, window_minutes: float = 5) -> DataFrame:
    """Total, active and percent active per motion sensor over the trailing window."""
    start, end = window_bounds(as_of, window_minutes)
    rows = motion.where((F.col(TS) >= start) & (F.col(TS) < end))
    agg = rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(F.col("detected")).alias("active_count")
    )
    return agg.select(
        "sensor_id", "total_count", "active_count",
        (F.col("active_count").cast("double") / F.col("total_count") * 100.0).alias("activity_rate"),
        start.alias("window_start"), end.alias("window_end"),
    )


def value_metrics(prefix: str) -> Column:
    """The four value statistics of one row as (m, v) structs, v rounded to decimal(10,2)."""
    return F.array(
        F.struct(F.lit(f"{prefix}_min").alias("m"), F.col("min_value").cast("decimal(10,2)").alias("v")),
        F.struct(F.lit(f"{prefix}_max").alias("m"), F.col("max_value").cast("decimal(10,2)").alias("v")),
        F.struct(F.lit(f"{prefix}_avg").alias("m"), mean_cents_rounded(F.col("sum_cents"), F.col("row_count")).alias("v")),
        F.struct(F.lit(f"{prefix}_std").alias("m"), round2_half_away(F.col("std_dev")).alias("v")),
    )


def motion_metrics() -> Column:
    """The motion rate of one row as a one-element (m, v) array."""
    return F.array(F.struct(
        F.lit("motion_rate").alias("m"), rate_rounded(F.col("active_count"), F.col("total_count")).alias("v"),
    ))


def metric_rows(stats: DataFrame, metrics: Column, keys: list[str]) -> DataFrame:
    """Unpivot an array of (m, v) metric structs into (keys, metric_name, value) rows."""
    return stats.select(*keys, F.inline(metrics)).select(
        *keys, F.col("m").alias("metric_name"), F.col("v").alias("value")
    )


def _metric_rows(stats: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
    return metric_rows(stats, value_metrics(prefix), keys)


def _motion_metric_rows(rates: DataFrame, keys: list[str]) -> DataFrame:
    return metric_rows(rates, motion_metrics(), keys)


SENSOR_ANALYTICS_COLUMNS = ("sensor_id", "metric_name", "value", "window_start", "window_end")


def sensor_analytics(temperature: DataFrame, humidity: DataFrame, motion: DataFrame,
                     as_of=K.DEFAULT_AS_OF, window_minutes: float = 5) -> DataFrame:
    """The nine trailing-window metrics per sensor in long form, decimal(10,2)."""
    keys = ["sensor_id", "window_start", "window_end"]
    t = _metric_rows(window_stats_parts(temperature, "temperature", as_of, window_minutes), "temp", keys)
    h = _metric_rows(window_stats_parts(humidity, "humidity", as_of, window_minutes), "humidity", keys)
    m = _motion_metric_rows(motion_rate(motion, as_of, window_minutes), keys)
    return t.unionByName(h).unionByName(m).select(*SENSOR_ANALYTICS_COLUMNS)


# -- aligned windows ------------------------------------------------------

def _bucketed(df: DataFrame, size_minutes: int) -> DataFrame:
    start = bucket_start(F.col(TS), size_minutes)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(size_minutes)))
    )


def value_window_parts(readings: DataFrame, size_minutes: int) -> DataFrame:
    agg = _bucketed(readings, size_minutes).groupBy("sensor_id", "window_start", "window_end").agg(*_value_aggs())
    return agg.withColumn("std_dev", F.coalesce(F.col("_std"), F.lit(0.0)))


def motion_window_parts(motion: DataFrame, size_minutes: int) -> DataFrame:
    return _bucketed(motion, size_minutes).groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(F.col("detected")).alias("active_count")
    )


def tumbling_window_analytics(temperature: DataFrame, humidity: DataFrame, motion: DataFrame,
                              size_minutes: int = 5) -> DataFrame:
    """The nine metrics for every aligned window [k*size, (k+1)*size) and sensor."""
    keys = ["sensor_id", "window_start", "window_end"]
    t = _metric_rows(value_window_parts(temperature, size_minutes), "temp", keys)
    h = _metric_rows(value_window_parts(humidity, size_minutes), "humidity", keys)
    m = _motion_metric_rows(motion_window_parts(motion, size_minutes), keys)
    return t.unionByName(h).unionByName(m).select(*SENSOR_ANALYTICS_COLUMNS)


# -- hourly trends ---------------------------------------------------------

def _hourly_values(readings: DataFrame, sensor_type: str, cond: Column, names: tuple[str, str, str]) -> DataFrame:
    rows = readings.where(cond)
    agg = rows.groupBy("sensor_id", F.date_trunc("hour", F.col(TS)).alias("hour")).agg(
        F.sum(cents(F.col("value"))).alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.min("value").cast("double").alias(names[1]), F.max("value").cast("double").alias(names[2]),
    )
    return agg.select(
        F.lit(sensor_type).alias("sensor_type"), "sensor_id", "hour",
        exact_mean(F.col("_sum"), F.col("_n")).alias(names[0]), names[1], names[2],
    )


def _hourly_motion(motion: DataFrame, cond: Column) -> DataFrame:
    agg = motion.where(cond).groupBy("sensor_id", F.date_trunc("hour", F.col(TS)).alias("hour")).agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if(F.col("detected")).alias("_active")
    )
    return agg.select(
        "sensor_id", "hour", "total_events",
        (F.col("_active").cast("double") / F.col("total_events") * 100.0).alias("activity_rate"),
    )


def hourly_value_trends(temperature: DataFrame, humidity: DataFrame, as_of=K.DEFAULT_AS_OF,
                        hours: float = 24) -> DataFrame:
    """Per type, sensor and hour: mean, min, max over [as_of - hours, as_of)."""
    cond = (F.col(TS) >= minus_hours(as_of, hours)) & (F.col(TS) < ts_lit(as_of))
    names = ("avg", "min", "max")
    return _hourly_values(temperature, "temperature", cond, names).unionByName(
        _hourly_values(humidity, "humidity", cond, names)
    )


def hourly_motion_trends(motion: DataFrame, as_of=K.DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Per motion sensor and hour: events and percent active over [as_of - hours, as_of)."""
    cond = (F.col(TS) >= minus_hours(as_of, hours)) & (F.col(TS) < ts_lit(as_of))
    return _hourly_motion(motion, cond)


def values_by_location(temperature: DataFrame, humidity: DataFrame, sensors: DataFrame,
                       as_of=K.DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Hourly value trends since as_of - hours (no upper bound) with registry location.

    Aggregates first, then joins the registry: its key is unique, so the inner
    join only drops whole null or unregistered groups, on far fewer rows.
    """
    cond = F.col(TS) >= minus_hours(as_of, hours)
    names = ("avg_value", "min_value", "max_value")
    agg = _hourly_values(temperature, "temperature", cond, names).unionByName(
        _hourly_values(humidity, "humidity", cond, names)
    )
    out = with_location(agg, sensors)
    return out.select("sensor_type", "sensor_id", "location", "hour", *names)


def location_value_trends(temperature: DataFrame, humidity: DataFrame, sensors: DataFrame,
                          as_of=K.DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """`values_by_location` in order of time."""
    return values_by_location(temperature, humidity, sensors, as_of, hours).orderBy("hour", "sensor_type", "sensor_id")


def motion_by_location(motion: DataFrame, sensors: DataFrame, as_of=K.DEFAULT_AS_OF,
                       hours: float = 24) -> DataFrame:
    """Hourly motion trends since as_of - hours (no upper bound) with registry location."""
    agg = _hourly_motion(motion, F.col(TS) >= minus_hours(as_of, hours))
    out = with_location(agg, sensors)
    return out.select("sensor_id", "location", "hour", "total_events", "activity_rate")


def location_motion_trends(motion: DataFrame, sensors: DataFrame, as_of=K.DEFAULT_AS_OF,
                           hours: float = 24) -> DataFrame:
    """`motion_by_location` in order of time."""
    return motion_by_location(motion, sensors, as_of, hours).orderBy("hour", "sensor_id")


HOUR_LABELS = tuple(f"{h:02d}:00" for h in range(24))


def activity_heatmap(location_motion: DataFrame, labels=HOUR_LABELS) -> DataFrame:
    """Unweighted mean activity rate per location and 'HH:00' label; 0.0 where empty.

    Each location present is expanded to the fixed 24 labels with `explode`
    (24 rows per location, no join), then left-joined to the label means.
    """
    rows = location_motion.where(F.col("location").isNotNull()).withColumn(
        "hour_label", F.date_format("hour", "HH:00")
    )
    means = rows.groupBy("location", "hour_label").agg(F.avg("activity_rate").alias("activity_rate"))
    grid = rows.select("location").distinct().select(
        "location", F.explode(F.array(*[F.lit(x) for x in labels])).alias("hour_label")
    )
    out = grid.join(means, ["location", "hour_label"], "left")
    return out.select("location", "hour_label", F.coalesce("activity_rate", F.lit(0.0)).alias("activity_rate"))


def activity_summary(location_motion: DataFrame) -> DataFrame:
    """Mean, max and min of hourly rates per location, rounded like pandas (ties to even)."""
    from casatel.functions.numeric import round2_half_even

    rows = location_motion.where(F.col("location").isNotNull())
    agg = rows.groupBy("location").agg(
        F.avg("activity_rate").alias("a"), F.max("activity_rate").alias("mx"), F.min("activity_rate").alias("mn")
    )
    return agg.select(
        "location",
        round2_half_even(F.col("a")).alias("avg_rate"),
        round2_half_even(F.col("mx")).alias("max_rate"),
        round2_half_even(F.col("mn")).alias("min_rate"),
    )


# -- range, monthly, daily and fleet averages -----------------------------

def _exact_avg(name: str) -> list[Column]:
    return [F.sum(cents(F.col("value"))).alias("_s"), F.count(F.lit(1)).alias("_n")]


def range_average(readings: DataFrame, start, end) -> DataFrame:
    """Exact mean per sensor over start <= ts < end."""
    agg = readings.where(in_range(F.col(TS), start, end)).groupBy("sensor_id").agg(*_exact_avg("avg_temp"))
    return agg.select("sensor_id", exact_mean(F.col("_s"), F.col("_n")).alias("avg_temp"))


def monthly_average(readings: DataFrame, start, end) -> DataFrame:
    """Exact mean per sensor and UTC calendar month, ordered by sensor then month."""
    agg = readings.where(in_range(F.col(TS), start, end)).groupBy(
        "sensor_id", F.date_trunc("month", F.col(TS)).alias("month")
    ).agg(*_exact_avg("avg_temp"))
    return agg.select("sensor_id", "month", exact_mean(F.col("_s"), F.col("_n")).alias("avg_temp")).orderBy(
        F.asc_nulls_last("sensor_id"), "month"
    )


def daily_average(readings: DataFrame, sensor_id: str, start, end) -> DataFrame:
    """One sensor's exact mean per UTC day, ordered by day."""
    rows = readings.where((F.col("sensor_id") == F.lit(sensor_id)) & in_range(F.col(TS), start, end))
    agg = rows.groupBy(F.date_trunc("day", F.col(TS)).alias("day")).agg(*_exact_avg("avg_temp"))
    return agg.select("day", exact_mean(F.col("_s"), F.col("_n")).alias("avg_temp")).orderBy("day")


def fleet_hourly_average(readings: DataFrame) -> DataFrame:
    """Exact mean per UTC hour across all sensors, ordered by hour."""
    agg = readings.groupBy(F.date_trunc("hour", F.col(TS)).alias("hour")).agg(*_exact_avg("avg_temp"))
    return agg.select("hour", exact_mean(F.col("_s"), F.col("_n")).alias("avg_temp")).orderBy("hour")
