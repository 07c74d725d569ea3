"""Decoding of the two raw inputs into typed reading fields.

Batch path: `reading_batches.body` is one JSON reading per row.
Message path: `sensor_messages.value` is UTF-8 JSON bytes from a broker.
Both give the same field set (sensor_id, timestamp, value_kind, value_num,
value_bool) so validation and storage are written once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casatel import constants as K
from casatel.functions import jsonval as J
from casatel.functions.plan import fence, spread
from casatel.functions.timefmt import parse_iso_timestamp


def distinct_readings(batches: DataFrame) -> DataFrame:
    """One row per (batch_id, position).

    A redelivered batch repeats its rows exactly (same key, arrival time and
    body), so whole-row `distinct` keeps one copy. It runs as a hash
    aggregate, where dropping duplicates on the two keys alone would sort
    every body to pick a first one. No key is hot: a batch holds few readings.
    """
    return batches.select("batch_id", "position", "received_at", "body").distinct()


FIELDS = ("sensor_id", "type", "value", "timestamp", "location", "unit")


def _staged_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """Typed reading fields from the parsed object `_obj`, in stages.

    Each stage is its own projection over the previous one's columns, so a
    field's variant and its kind are computed once per row and referenced by
    name, instead of repeating the lookup inside every CASE branch.
    """
    o = F.col("_obj")
    s1 = df.select(*keep, o.isNull().alias("_no_obj"), *[J.field(o, k).alias(f"_f_{k}") for k in FIELDS])
    s2 = s1.select(*keep, "_no_obj", *[F.col(f"_f_{k}") for k in FIELDS],
                   *[F.schema_of_variant(F.col(f"_f_{k}")).alias(f"_s_{k}") for k in FIELDS])

    def text(k):
        return F.when(F.col(f"_s_{k}") == "STRING", F.try_variant_get(F.col(f"_f_{k}"), "$", "string"))

    kind = F.when(~F.col("_no_obj"), J.kind_of(F.col("_s_value")))
    s3 = s2.select(
        *keep, "_no_obj",
        text("sensor_id").alias("sensor_id"), text("type").alias("declared_type"),
        text("location").alias("location"), text("unit").alias("unit"),
        text("timestamp").alias("_ts_text"), text("value").alias("value_text"),
        kind.alias("value_kind"), F.col("_f_value"),
        F.col("_s_timestamp").isNotNull().alias("_ts_present"),
        (F.col("_s_timestamp").isNotNull() & (F.col("_s_timestamp") != "VOID")).alias("_ts_given"),
        F.coalesce((F.col("_s_sensor_id") == "STRING") & (F.col("_s_type") == "STRING"), F.lit(False)).alias("_ids_ok"),
    )
    k = F.col("value_kind")
    s4 = s3.select(
        *keep, "_no_obj", "sensor_id", "declared_type", "location", "unit", "value_text", "value_kind",
        J.number_value(F.col("_f_value"), k).alias("value_num"),
        J.bool_value(F.col("_f_value"), k).alias("value_bool"),
        parse_iso_timestamp(F.col("_ts_text")).alias("timestamp"),
        "_ts_present", "_ts_given", "_ids_ok",
    )
    return s4.withColumn("_bad_ts", F.col("_ts_given") & F.col("timestamp").isNull())


def decode_reading_batches(batches: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decode each distinct batch reading.

    Output: batch_id, position, received_at, body, sensor_id, timestamp,
    value_kind, value_num, value_bool, location, unit, decode_error.
    decode_error is 'Unreadable record' for a body that is not one JSON object
    (all fields null then) and 'Bad timestamp' for a timestamp that is present,
    not null and not ISO 8601 text.
    """
    src = distinct_readings(batches) if dedupe else spread(batches, ["batch_id", "position"])
    keep = ["batch_id", "position", "received_at", "body"]
    parsed = src.select(*keep, J.parse_object(F.col("body")).alias("_obj"))
    f = _staged_fields(parsed, keep)
    err = (
        F.when(F.col("_no_obj"), F.lit(K.ERR_UNREADABLE))
        .when(F.col("_bad_ts"), F.lit(K.ERR_BAD_TIMESTAMP))
    )
    return fence(f.select(
        *keep, "sensor_id", "timestamp", "value_kind", "value_num", "value_bool", "location", "unit",
        err.alias("decode_error"),
    ))


def distinct_decoded(decoded: DataFrame, columns) -> DataFrame:
    """One row per (batch_id, position) of readings decoded without dedup.

    Copies of a reading are identical rows, so they decode to identical
    fields; deduplicating the few columns a query needs, after decoding and
    after its filters, shuffles those columns instead of the raw bodies.
    `columns` must include batch_id and position.
    """
    return decoded.select(*columns).distinct()


DECODED_BATCH_COLUMNS = (
    "batch_id", "position", "sensor_id", "timestamp", "value_kind", "value_num",
    "value_bool", "location", "unit", "decode_error",
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every broker message from its value bytes; the first failure wins.

    null value: 'Empty message'; invalid UTF-8: 'Not UTF-8'; not one JSON
    object: 'Unreadable record'; sensor_id, type, value or timestamp absent, or
    sensor_id / type not strings: 'Missing required fields'; a null or
    non-ISO timestamp: 'Bad timestamp'. The key and broker time play no part.
    Output: topic, partition, offset, broker_time, raw, sensor_id,
    declared_type, timestamp, value_kind, value_num, value_bool, value_text,
    decode_error.
    """
    keep = ["topic", "partition", "offset", "broker_time", "raw", "_empty", "_not_utf8"]
    base = spread(messages, ["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("_text"), F.col("value").isNull().alias("_empty"),
    )
    base = base.select(
        "topic", "partition", "offset", "broker_time", "_empty", "_text",
        F.is_valid_utf8(F.col("_text")).alias("_utf8"),
    )
    base = base.select(
        "topic", "partition", "offset", "broker_time", "_empty",
        F.when(F.col("_utf8"), F.col("_text")).alias("raw"),
        (~F.col("_empty") & ~F.col("_utf8")).alias("_not_utf8"),
        F.when(F.col("_utf8"), J.parse_object(F.col("_text"))).alias("_obj"),
    )
    f = _staged_fields(base, keep)
    missing = ~F.col("_ids_ok") | ~F.col("_ts_present") | (F.col("value_kind") == "absent")
    err = (
        F.when(F.col("_empty"), F.lit(K.ERR_EMPTY))
        .when(F.col("_not_utf8"), F.lit(K.ERR_NOT_UTF8))
        .when(F.col("_no_obj"), F.lit(K.ERR_UNREADABLE))
        .when(missing, F.lit(K.ERR_MISSING))
        .when(F.col("timestamp").isNull(), F.lit(K.ERR_BAD_TIMESTAMP))
    )
    return fence(f.select(
        "topic", "partition", "offset", "broker_time", "raw", "sensor_id", "declared_type", "timestamp",
        "value_kind", "value_num", "value_bool", "value_text", err.alias("decode_error"),
    ))


DECODED_MESSAGE_COLUMNS = (
    "topic", "partition", "offset", "sensor_id", "declared_type", "timestamp",
    "value_kind", "value_num", "value_bool", "decode_error",
)
