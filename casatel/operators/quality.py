"""The validator's quality counters and rates per sensor type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casatel import constants as K

COUNTER_COLUMNS = ("sensor_type", "total_readings", "invalid_readings", "missing_values", "out_of_range_values")


def counter_aggs() -> list:
    e = F.col("error")
    return [
        F.count_if(e.isNull()).alias("total_readings"),
        F.count_if(e == K.ERR_VALUE_TYPE).alias("invalid_readings"),
        F.count_if(e == K.ERR_MISSING).alias("missing_values"),
        F.count_if(e.startswith("Value out of range")).alias("out_of_range_values"),
    ]


def counted_rows(validated: DataFrame) -> DataFrame:
    """Rows the counters see: a known sensor type and no decode error."""
    return validated.where(F.col("sensor_type").isNotNull() & F.col("decode_error").isNull())


def with_all_types(counts: DataFrame) -> DataFrame:
    """One row for each sensor type, zeros where a type has no rows.

    The three types are a fixed literal array exploded in one row, then
    left-joined to the (at most three-row) aggregate."""
    spark = counts.sparkSession
    types = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in K.SENSOR_TYPES])).alias("sensor_type"))
    joined = types.join(counts, "sensor_type", "left")
    return joined.select(
        "sensor_type", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTER_COLUMNS[1:]]
    )


def counters(counted: DataFrame) -> DataFrame:
    """The four counters per sensor type over rows already restricted to
    counted_rows (columns sensor_type and error suffice)."""
    return with_all_types(counted.groupBy("sensor_type").agg(*counter_aggs()))


def quality_counters(validated: DataFrame) -> DataFrame:
    """valid, wrong-type, missing and out-of-range counts per sensor type."""
    return counters(counted_rows(validated))


def quality_report(counters: DataFrame) -> DataFrame:
    """Rates per type with at least one valid reading; the divisor is the valid count."""
    n = F.col("total_readings").cast("double")
    rows = counters.where(F.col("total_readings") > 0)
    return rows.select(
        "sensor_type", "total_readings",
        ((F.col("invalid_readings") + F.col("missing_values") + F.col("out_of_range_values")) / n * 100.0).alias("error_rate"),
        (F.col("missing_values") / n * 100.0).alias("missing_rate"),
        (F.col("out_of_range_values") / n * 100.0).alias("out_of_range_rate"),
    )
