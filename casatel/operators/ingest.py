"""Verdicts of the two ingest paths: what each input record becomes.

Batch path (raw JSON readings): decode, validate, store constraints, registry.
Message path (broker dump): decode, route on the declared type, store
constraints, registry. Each record gets an outcome (its stored table's type,
'point_only' for messages of another type, or 'quarantined') and the first
error. These frames are lazy; the jobs in `casatel.plans.ingest` write them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.functions.timefmt import ts_lit
from casatel.operators.decode import decode_messages, decode_reading_batches
from casatel.operators.registry import flag_registered
from casatel.operators.validate import (
    store_error, stored_value, validate_readings, with_constraints,
)

QUARANTINED = "quarantined"
POINT_ONLY = "point_only"

# Bits of a reading's id, after the sign: batch id and position.
_POSITION_BITS = 20
_MAX_BATCH_ID = (1 << (63 - _POSITION_BITS)) - 1
# Bits of a message's id, after the sign and a zero: topic, partition and offset.
_TOPIC_BITS, _PARTITION_BITS = 2, 16
_MAX_OFFSET = (1 << (62 - _TOPIC_BITS - _PARTITION_BITS)) - 1


def _hashed_id(*key: Column) -> Column:
    """Below all packed ids, which it cannot meet: for keys too large to pack, where two may share an id."""
    return F.lit(-(1 << 62)) - 1 - F.shiftrightunsigned(F.xxhash64(*key), 2)


def reading_id(batch_id: Column, position: Column) -> Column:
    """Stable surrogate id of a batch reading: batch_id and position packed into one positive bigint."""
    packable = position.between(0, (1 << _POSITION_BITS) - 1) & batch_id.between(0, _MAX_BATCH_ID)
    return F.when(packable, F.shiftleft(batch_id, _POSITION_BITS) + position.cast("long")).otherwise(_hashed_id(batch_id, position))


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable surrogate id of a message: its place in the broker packed into one negative bigint, which no reading has."""
    number = F.array_position(F.array(*map(F.lit, K.MESSAGE_TOPICS)), topic) - 1
    packable = (number >= 0) & partition.between(0, (1 << _PARTITION_BITS) - 1) & offset.between(0, _MAX_OFFSET)
    packed = F.shiftleft(F.shiftleft(offset, _PARTITION_BITS) + partition, _TOPIC_BITS) + number
    return F.when(packable, -packed - 1).otherwise(_hashed_id(topic, partition, offset))


def outcome_of(error: Column, target_type: Column) -> Column:
    return F.when(error.isNull(), target_type).otherwise(F.lit(QUARANTINED))


def reading_verdicts(batches: DataFrame, sensors: DataFrame, as_of=K.DEFAULT_AS_OF, dedupe: bool = True) -> DataFrame:
    """One row per distinct batch reading with its outcome.

    Columns: batch_id, position, received_at, body, sensor_id, sensor_type,
    timestamp, value_kind, value_num, value_bool, is_valid, error, outcome,
    target_table, stored_value, id, created_at.
    """
    v = validate_readings(decode_reading_batches(batches, dedupe=dedupe))
    st = F.col("sensor_type")
    v = v.withColumn(
        "error",
        F.coalesce(F.col("error"), store_error(st, F.col("value_num"), F.col("value_kind"))),
    )
    v = flag_registered(v, sensors, "_registered")
    v = v.withColumn(
        "error",
        F.coalesce(F.col("error"), F.when(~F.col("_registered"), F.lit(K.ERR_UNREGISTERED))),
    ).drop("_registered")
    stored = F.col("error").isNull()
    table = F.create_map(*[x for ty in K.SENSOR_TYPES for x in (F.lit(ty), F.lit(K.TABLE_OF_TYPE[ty]))])[st]
    return v.select(
        "batch_id", "position", "received_at", "body", "sensor_id", "sensor_type",
        "timestamp", "value_kind", "value_num", "value_bool", "is_valid", "error",
        outcome_of(F.col("error"), st).alias("outcome"),
        F.when(stored, table).alias("target_table"),
        F.when(stored, stored_value(st, F.col("value_num"), F.col("value_bool"))).alias("stored_value"),
        F.when(stored, reading_id(F.col("batch_id"), F.col("position"))).alias("id"),
        F.when(stored, ts_lit(as_of)).alias("created_at"),
    )


READING_OUTCOME_COLUMNS = ("batch_id", "position", "sensor_id", "outcome", "error", "stored_value")


def message_verdicts(messages: DataFrame, sensors: DataFrame, as_of=K.DEFAULT_AS_OF) -> DataFrame:
    """One row per message with its outcome.

    Columns: topic, partition, offset, broker_time, raw, sensor_id,
    declared_type, timestamp, value_kind, value_num, value_bool, error,
    outcome, target_table, stored_value, id, created_at.
    """
    c = with_constraints(decode_messages(messages))
    c = flag_registered(c, sensors, "_registered")
    routed = F.col("target_table").isNotNull()
    error = F.coalesce(
        F.col("decode_error"),
        F.col("constraint_error"),
        F.when(routed & ~F.col("_registered"), F.lit(K.ERR_UNREGISTERED)),
    )
    c = c.withColumn("error", error).drop("_registered")
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit(QUARANTINED))
        .when(routed, F.col("declared_type"))
        .otherwise(F.lit(POINT_ONLY))
    )
    stored = F.col("error").isNull() & routed
    return c.select(
        "topic", "partition", "offset", "broker_time", "raw", "sensor_id",
        "declared_type", "timestamp", "value_kind", "value_num", "value_bool", "error",
        outcome.alias("outcome"),
        F.when(stored, F.col("target_table")).alias("target_table"),
        F.when(stored, F.col("stored_value")).alias("stored_value"),
        F.when(stored, message_id(F.col("topic"), F.col("partition"), F.col("offset"))).alias("id"),
        F.when(stored, ts_lit(as_of)).alias("created_at"),
    )


MESSAGE_OUTCOME_COLUMNS = ("topic", "partition", "offset", "sensor_id", "outcome", "error", "stored_value")


def stored_rows(verdicts: DataFrame, table: str) -> DataFrame:
    """The rows a verdict frame stores in one table, in that table's schema, marked as `ingested`."""
    rows = verdicts.where(F.col("target_table") == table)
    if table == "motion_events":
        value = (F.col("stored_value") == 1.0).alias("detected")
    else:
        value = F.col("stored_value").cast("decimal(5,2)").alias("value")
    return rows.select("id", "sensor_id", value, "timestamp", "created_at", F.lit(True).alias("ingested"))


def timeseries_points(verdicts: DataFrame) -> DataFrame:
    """Time-series points of the message path: every stored or point-only message."""
    pts = verdicts.where(F.col("outcome") != QUARANTINED)
    return pts.select(
        "topic", "partition", "offset",
        F.col("declared_type").alias("measurement"),
        F.create_map(F.lit("sensor_id"), F.col("sensor_id")).alias("tags"),
        "value_num", "value_bool",
        F.col("timestamp").alias("time"),
        F.to_date(F.col("timestamp")).alias("date"),
    )


def quarantine_rows(verdicts: DataFrame, source: str) -> DataFrame:
    """Quarantined records with their raw text and reason, in the quarantine schema."""
    q = verdicts.where(F.col("outcome") == QUARANTINED)
    if source == "reading_batches":
        return q.select(
            F.lit(source).alias("source"),
            F.format_string("%d:%d", F.col("batch_id"), F.col("position")).alias("record_key"),
            "batch_id", "position",
            F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            "received_at", F.col("body").alias("raw"), "error",
        )
    return q.select(
        F.lit(source).alias("source"),
        F.format_string("%s:%d:%d", F.col("topic"), F.col("partition"), F.col("offset")).alias("record_key"),
        F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("position"),
        "topic", "partition", "offset",
        F.col("broker_time").alias("received_at"), "raw", "error",
    )


def quarantine_summary(reading_v: DataFrame, message_v: DataFrame) -> DataFrame:
    """Quarantined records per source, error and UTC day."""
    r = reading_v.where(F.col("outcome") == QUARANTINED).select(
        F.lit("reading_batches").alias("source"), "error", "received_at"
    )
    m = message_v.where(F.col("outcome") == QUARANTINED).select(
        F.lit("sensor_messages").alias("source"), "error", F.col("broker_time").alias("received_at")
    )
    q = r.unionByName(m)
    return q.groupBy("source", "error", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records")
    )
