"""Sensor type from the sensor id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casatel.constants import TYPE_MARKERS


def sensor_type_of(sensor_id: Column) -> Column:
    """First matching plain substring: temp_sensor, humidity_sensor, motion_sensor.

    `contains` is a literal, case-sensitive test ('_' is not a wildcard as it
    would be in LIKE). Null ids and ids with no marker give null.
    """
    expr = None
    for marker, sensor_type in TYPE_MARKERS:
        cond = sensor_id.contains(marker)
        expr = F.when(cond, F.lit(sensor_type)) if expr is None else expr.when(cond, F.lit(sensor_type))
    return expr
