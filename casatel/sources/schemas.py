"""Fixed schemas of every table the jobs read or write. No inference."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _D, _B = T.TimestampType(), T.DoubleType(), T.BooleanType()
_DEC52 = T.DecimalType(5, 2)
_BIN = T.BinaryType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SENSORS = _struct(
    ("sensor_id", _S), ("type", _S), ("location", _S), ("status", _S),
    ("last_reading", _TS), ("created_at", _TS), ("updated_at", _TS),
)
SENSOR_UPDATES = _struct(
    ("change_id", _L), ("sensor_id", _S), ("type", _S), ("location", _S), ("changed_at", _TS),
)
READING_BATCHES = _struct(
    ("batch_id", _L), ("position", _I), ("received_at", _TS), ("body", _S),
)
SENSOR_MESSAGES = _struct(
    ("key", _BIN), ("value", _BIN), ("topic", _S), ("partition", _I),
    ("offset", _L), ("timestamp", _TS),
)
VALUE_READINGS = _struct(
    ("id", _L), ("sensor_id", _S), ("value", _DEC52), ("timestamp", _TS), ("created_at", _TS),
)
MOTION_EVENTS = _struct(
    ("id", _L), ("sensor_id", _S), ("detected", _B), ("timestamp", _TS), ("created_at", _TS),
)
BATCH_METRICS = _struct(
    ("run_id", _S), ("batch_id", _L), ("batch_size", _L), ("processing_time", _D),
    ("error_count", _L), ("finished_at", _TS),
)

TABLE_SCHEMAS = {
    "sensors": SENSORS,
    "sensor_updates": SENSOR_UPDATES,
    "reading_batches": READING_BATCHES,
    "sensor_messages": SENSOR_MESSAGES,
    "temperature_readings": VALUE_READINGS,
    "humidity_readings": VALUE_READINGS,
    "motion_events": MOTION_EVENTS,
    "batch_metrics": BATCH_METRICS,
}

# What a store adds to its reading tables: whether an ingest brought the row (null in given tables).
INGESTED = T.StructField("ingested", _B, True)

# Quarantine of the two ingest paths: the raw record and why it was refused.
QUARANTINE = _struct(
    ("source", _S), ("record_key", _S), ("batch_id", _L), ("position", _I),
    ("topic", _S), ("partition", _I), ("offset", _L), ("received_at", _TS),
    ("raw", _S), ("error", _S),
)

# One row per ingested batch (or micro-batch of the streaming ingest).
BATCH_LOG_SCHEMA = _struct(
    ("batch_id", _L), ("received_at", _TS), ("batch_size", _L), ("stored_count", _L),
    ("error_count", _L), ("processing_time", _D),
)

# Window metrics (the sensor_analytics table without its id and created_at).
METRICS = _struct(
    ("sensor_id", _S), ("metric_name", _S), ("value", T.DecimalType(10, 2)),
    ("window_start", _TS), ("window_end", _TS),
)
SUSTAINED_ALERTS = _struct(
    ("sensor_id", _S), ("run_start", _TS), ("run_end", _TS), ("readings", _L), ("max_value", _D),
)
