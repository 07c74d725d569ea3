"""Validation of decoded readings and the store constraints.

The batch validator runs its checks in order and the first failure wins:
decode error, sensor type, required fields, value type, range. The store
then refuses ids over 50 characters, values that overflow decimal(5,2),
non-boolean motion values and unregistered sensors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.functions.classify import sensor_type_of
from casatel.operators.registry import flag_registered
from casatel.operators.registry import registry_ids, sized_broadcast

# A plain decimal number in text: sign, digits, optional fraction, spaces around.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def range_message(sensor_type: str) -> str:
    lo, hi = K.VALID_RANGE[sensor_type]
    return f"Value out of range [{lo}, {hi}]"


def classify_sensor(decoded: DataFrame) -> DataFrame:
    """Sensor type of each distinct non-null sensor id."""
    ids = decoded.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    return ids.select("sensor_id", sensor_type_of(F.col("sensor_id")).alias("sensor_type"))


def validation_error(sensor_type: Column) -> Column:
    """The validator's verdict over decoded batch fields; null when valid."""
    kind = F.col("value_kind")
    v = F.col("value_num")
    err = (
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(sensor_type.isNull(), F.lit(K.ERR_SENSOR_TYPE))
        .when(F.col("timestamp").isNull() | (kind == "absent"), F.lit(K.ERR_MISSING))
        .when(~kind.isin("number", "boolean"), F.lit(K.ERR_VALUE_TYPE))
    )
    for t, (lo, hi) in K.VALID_RANGE.items():
        # NaN compares above every number, so `between` refuses it too.
        err = err.when((sensor_type == t) & ~v.between(lo, hi), F.lit(range_message(t)))
    return err


def validate_readings(decoded: DataFrame) -> DataFrame:
    """Add sensor_type, is_valid and error to decoded batch readings."""
    st = sensor_type_of(F.col("sensor_id"))
    out = decoded.withColumn("sensor_type", st).withColumn("error", validation_error(F.col("sensor_type")))
    return out.withColumn("is_valid", F.col("error").isNull())


def rounded_value(value: Column) -> Column:
    """Two places, half away from zero (2.675 gives 2.68)."""
    return F.round(value, 2)


def store_error(sensor_type: Column, value: Column, value_kind: Column) -> Column:
    """Store constraints after validation: id length, overflow, boolean type."""
    rounded = rounded_value(value)
    return (
        F.when(F.length(F.col("sensor_id")) > K.MAX_SENSOR_ID_LENGTH, F.lit(K.ERR_TOO_LONG))
        .when(sensor_type.isin("temperature", "humidity") & ~(F.abs(rounded) < K.VALUE_LIMIT), F.lit(K.ERR_OVERFLOW))
        .when((sensor_type == "motion") & (value_kind != "boolean"), F.lit(K.ERR_BOOLEAN))
    )


def stored_value(sensor_type: Column, value: Column, value_bool: Column) -> Column:
    return F.when(sensor_type == "motion", value_bool.cast("double")).otherwise(rounded_value(value))


def check_registered(validated: DataFrame, sensors: DataFrame) -> DataFrame:
    """Valid readings whose sensor id is not in the registry (the orphans)."""
    ids = sized_broadcast(registry_ids(sensors))
    valid = validated.where(F.col("is_valid"))
    orphans = valid.join(ids, valid["sensor_id"] == ids["_reg_id"], "left_anti")
    return orphans.select("batch_id", "position", "sensor_id", "sensor_type")


def message_value(value_kind: Column, value_num: Column) -> Column:
    """Numeric value of a message for the value tables: numbers, or strings
    holding a plain decimal (the store would coerce those)."""
    text = F.col("value_text")
    return (
        F.when(value_kind == "number", value_num)
        .when((value_kind == "string") & text.rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))
    )


def with_constraints(decoded_messages: DataFrame) -> DataFrame:
    """Add target_table, stored_value and constraint_error to decoded messages.

    Only rows that decoded and whose declared_type is exactly 'temperature',
    'humidity' or 'motion' are routed to a table; the others get nulls.
    """
    t = F.col("declared_type")
    routed = F.col("decode_error").isNull() & t.isin(*K.SENSOR_TYPES)
    num = message_value(F.col("value_kind"), F.col("value_num"))
    rounded = rounded_value(F.col("_num"))
    err = (
        F.when(~routed, F.lit(None).cast("string"))
        .when(F.length(F.col("sensor_id")) > K.MAX_SENSOR_ID_LENGTH, F.lit(K.ERR_TOO_LONG))
        .when(t.isin("temperature", "humidity") & F.col("_num").isNull(), F.lit(K.ERR_VALUE_TYPE))
        .when(t.isin("temperature", "humidity") & ~(F.abs(rounded) < K.VALUE_LIMIT), F.lit(K.ERR_OVERFLOW))
        .when((t == "motion") & (F.col("value_kind") != "boolean"), F.lit(K.ERR_BOOLEAN))
    )
    table = F.create_map(*[x for ty in K.SENSOR_TYPES for x in (F.lit(ty), F.lit(K.TABLE_OF_TYPE[ty]))])[t]
    value = F.when(
        routed & F.col("constraint_error").isNull(),
        F.when(t == "motion", F.col("value_bool").cast("double")).otherwise(rounded),
    )
    return (
        decoded_messages.withColumn("_num", num)
        .withColumn("constraint_error", err)
        .withColumn("target_table", F.when(routed, table))
        .withColumn("stored_value", value)
        .drop("_num")
    )


def enforce_constraints(decoded_messages: DataFrame) -> DataFrame:
    """Store-constraint verdict for each routed message; error null when it passes."""
    c = with_constraints(decoded_messages).where(F.col("target_table").isNotNull())
    return c.select(
        "topic", "partition", "offset", "target_table", "stored_value",
        F.col("constraint_error").alias("error"),
    )


def registry_checked(df: DataFrame, sensors: DataFrame, error_col: str = "error") -> DataFrame:
    """Set error 'Unregistered sensor' on rows without one whose id is not registered."""
    flagged = flag_registered(df, sensors, "_registered")
    return flagged.withColumn(
        error_col,
        F.coalesce(F.col(error_col), F.when(~F.col("_registered"), F.lit(K.ERR_UNREGISTERED))),
    ).drop("_registered")
