"""Joins to the sensor registry.

The registry is a dimension table: small next to the readings, but it grows
with the fleet. Joins broadcast it only after checking its row count against
a bound; beyond the bound they fall back to a shuffle join, where adaptive
execution splits the partitions of hot sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registries up to this many rows are broadcast (about 100 bytes a row).
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`broadcast(df)` when df has at most max_rows rows, else df unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def registry_ids(sensors: DataFrame) -> DataFrame:
    """Distinct registered ids, as a one-column frame `_reg_id`."""
    return sensors.select(F.col("sensor_id").alias("_reg_id")).where(F.col("_reg_id").isNotNull()).distinct()


def flag_registered(df: DataFrame, sensors: DataFrame, flag: str = "registered") -> DataFrame:
    """Add a boolean column: sensor_id equals a registry id exactly."""
    ids = sized_broadcast(registry_ids(sensors))
    joined = df.join(ids, df["sensor_id"] == ids["_reg_id"], "left")
    return joined.withColumn(flag, F.col("_reg_id").isNotNull()).drop("_reg_id")


def with_location(df: DataFrame, sensors: DataFrame, how: str = "inner") -> DataFrame:
    """Join facts to the registry on sensor_id and add its location.

    Inner join: null and unregistered ids drop out. The registry key is
    unique, so aggregating before this join gives the same rows for less work.
    """
    reg = sized_broadcast(
        sensors.select(F.col("sensor_id").alias("_reg_id"), F.col("location").alias("location"))
    )
    return df.join(reg, df["sensor_id"] == reg["_reg_id"], how).drop("_reg_id")
