"""Latest state per sensor and the dashboard's derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.operators.registry import with_location


def as_value_frame(df: DataFrame, table: str) -> DataFrame:
    """A stored table with `value` as double (motion: detected -> 1.0 / 0.0)."""
    if table == "motion_events":
        value = F.col("detected").cast("double")
    else:
        value = F.col("value").cast("double")
    return df.select("id", "sensor_id", value.alias("value"), "timestamp")


def latest_per_sensor(df: DataFrame, sensor_type: str) -> DataFrame:
    """Newest row per sensor by timestamp, ties to the greater id.

    `max(struct(timestamp, id, value))` is an ordinary aggregate: the map side
    keeps one candidate per sensor and task, so a hot sensor never gathers
    its rows in one place.
    """
    agg = df.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.max(F.struct("timestamp", "id", "value")).alias("_top")
    )
    return agg.select(
        F.lit(sensor_type).alias("sensor_type"), "sensor_id",
        F.col("_top.id").alias("id"), F.col("_top.value").alias("value"),
        F.col("_top.timestamp").alias("timestamp"),
    )


LATEST_COLUMNS = ("sensor_type", "sensor_id", "id", "value", "timestamp", "location")


def latest_readings(temperature: DataFrame, humidity: DataFrame, motion: DataFrame,
                    sensors: DataFrame) -> DataFrame:
    """Each registered sensor's newest stored reading per type, with its location."""
    parts = [
        latest_per_sensor(as_value_frame(temperature, "temperature_readings"), "temperature"),
        latest_per_sensor(as_value_frame(humidity, "humidity_readings"), "humidity"),
        latest_per_sensor(as_value_frame(motion, "motion_events"), "motion"),
    ]
    latest = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return with_location(latest, sensors).select(*LATEST_COLUMNS)


def gauge_bands(latest: DataFrame) -> DataFrame:
    """Gauge band of each temperature and humidity sensor's latest value.

    Cuts at 33% and 66% of the gauge range; a band includes its lower edge.
    over_threshold: strictly above the gauge marker.
    """
    rows = latest.where(F.col("sensor_type").isin("temperature", "humidity"))
    band = None
    over = None
    for t, (cut1, cut2) in K.GAUGE_CUTS.items():
        is_t = F.col("sensor_type") == t
        b = F.when(F.col("value") < cut1, "low").when(F.col("value") < cut2, "medium").otherwise("high")
        band = F.when(is_t, b) if band is None else band.when(is_t, b)
        o = F.col("value") > K.GAUGE_MARKER[t]
        over = F.when(is_t, o) if over is None else over.when(is_t, o)
    return rows.select("sensor_type", "sensor_id", "value", band.alias("band"), over.alias("over_threshold"))


def motion_status(latest: DataFrame) -> DataFrame:
    """'Active' / 'Inactive' and last-seen time of day of each motion sensor."""
    rows = latest.where(F.col("sensor_type") == "motion")
    return rows.select(
        "sensor_id", "location",
        F.when(F.col("value") == 1.0, "Active").otherwise("Inactive").alias("status"),
        F.date_format("timestamp", "HH:mm:ss").alias("last_seen"),
    )


def status_overview(latest: DataFrame) -> DataFrame:
    """One row: sensors reporting, active and total motion sensors, mean latest values."""
    t = F.col("sensor_type")
    return latest.agg(
        F.count(F.lit(1)).alias("total_sensors"),
        F.count_if((t == "motion") & (F.col("value") == 1.0)).alias("active_motion"),
        F.count_if(t == "motion").alias("total_motion"),
        F.avg(F.when(t == "temperature", F.col("value"))).alias("avg_temperature"),
        F.avg(F.when(t == "humidity", F.col("value"))).alias("avg_humidity"),
    )
