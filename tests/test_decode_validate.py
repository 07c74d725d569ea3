"""Decoding and validation against a plain-Python reference and edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casatel.operators import decode as D
from casatel.operators import validate as V
from casatel.sources.schemas import READING_BATCHES, SENSOR_MESSAGES
from casatel.sources.tables import Tables
from tests import reference_impl as R


def _batch_frame(spark, bodies):
    t = dt.datetime(2025, 1, 15, 10, 0, 0)
    return spark.createDataFrame([(1, i, t, b) for i, b in enumerate(bodies)], READING_BATCHES)


def test_decode_matches_python_reference_on_whole_table(spark, any_root):
    batches = Tables(spark, any_root).reading_batches
    got = {
        (r.batch_id, r.position): (r.sensor_id, r.timestamp, r.value_kind, r.value_num, r.value_bool, r.decode_error)
        for r in D.decode_reading_batches(batches).collect()
    }
    bodies = {(r.batch_id, r.position): r.body for r in batches.collect()}
    assert set(got) == set(bodies)
    for key, body in bodies.items():
        exp = R.decode_body(body)
        assert got[key] == exp, (body, got[key], exp)


def test_validation_matches_python_reference_on_whole_table(spark, any_root):
    batches = Tables(spark, any_root).reading_batches
    v = V.validate_readings(D.decode_reading_batches(batches))
    for r in v.collect():
        exp = R.validate((r.sensor_id, r.timestamp, r.value_kind, r.value_num, r.value_bool, r.decode_error))
        assert (r.sensor_type, r.error) == exp, r
        assert r.is_valid == (r.error is None)


def test_range_edges_and_types(spark):
    # Made-up readings for the test: range edges, bad kinds, odd ids.
    bodies = [
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T10:00:00", "value": 15.0}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T10:00:00", "value": 30.0}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T10:00:00", "value": 14.99}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T10:00:00", "value": 30.004}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T10:00:00", "value": true}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T10:00:00", "value": null}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T10:00:00", "value": "23.5"}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T10:00:00"}',
        '{"sensor_id": "x_temp_sensor_9", "timestamp": "2025-01-15T10:00:00", "value": 20}',
        '{"sensor_id": "tempXsensor_1", "timestamp": "2025-01-15T10:00:00", "value": 20}',
        '{"sensor_id": "TEMP_SENSOR_1", "timestamp": "2025-01-15T10:00:00", "value": 20}',
        '{"sensor_id": "motion_sensor_1", "timestamp": "2025-01-15T10:00:00", "value": 7}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2024", "value": 20}',
        '{"sensor_id": "temp_sensor_1", "timestamp": "2025-01-15T12:00:00+02:00", "value": 20}',
        '{"sensor_id": "temp_sensor_1", "timestamp": null, "value": 20}',
        '{"sensor_id": "temp_sensor_1", "value": NaN, "timestamp": "2025-01-15T10:00:00"}',
        '{"sensor_id": "temp_sensor_1", "sensor_id": "temp_sensor_2", "value": 20, "timestamp": "2025-01-15T10:00:00"}',
        '[1]',
        '{bad',
    ]
    rows = V.validate_readings(D.decode_reading_batches(_batch_frame(spark, bodies))).orderBy("position").collect()
    errors = [r.error for r in rows]
    assert errors == [
        None, None,
        "Value out of range [15.0, 30.0]", "Value out of range [15.0, 30.0]", "Value out of range [15.0, 30.0]",
        "Invalid value type", "Invalid value type", "Missing required fields",
        None, "Invalid sensor type", "Invalid sensor type",
        None, "Bad timestamp", None, "Missing required fields",
        "Unreadable record", "Unreadable record", "Unreadable record", "Unreadable record",
    ]
    assert rows[13].timestamp == dt.datetime(2025, 1, 15, 10, 0, 0)
    assert rows[8].sensor_type == "temperature"


def test_messages_decode_errors(spark):
    # Made-up broker records for the test, including invalid UTF-8 bytes.
    t = dt.datetime(2025, 1, 15, 10, 0, 0)
    values = [
        None,
        b"\xff\xfe{}",
        b"{bad",
        b"[1]",
        b'{"sensor_id": "temp_sensor_1", "value": 1, "timestamp": "2025-01-15T10:00:00"}',
        b'{"sensor_id": "temp_sensor_1", "type": "temperature", "value": 1, "timestamp": "2024"}',
        b'{"sensor_id": "temp_sensor_1", "type": "temperature", "value": 1, "timestamp": null}',
        b'{"sensor_id": 5, "type": "temperature", "value": 1, "timestamp": "2025-01-15T10:00:00"}',
        b'{"sensor_id": "temp_sensor_1", "type": "temperature", "value": 2.675, "timestamp": "2025-01-15T10:00:00"}',
    ]
    df = spark.createDataFrame(
        [(None, bytearray(v) if v is not None else None, "temperature_data", 0, i, t) for i, v in enumerate(values)],
        SENSOR_MESSAGES,
    )
    rows = D.decode_messages(df).orderBy("offset").collect()
    assert [r.decode_error for r in rows] == [
        "Empty message", "Not UTF-8", "Unreadable record", "Unreadable record",
        "Missing required fields", "Bad timestamp", "Bad timestamp", "Missing required fields", None,
    ]
    c = V.enforce_constraints(D.decode_messages(df)).collect()
    assert [(r.stored_value, r.error) for r in c] == [(2.68, None)]


@pytest.mark.parametrize("value,expected", [
    ('"23.5"', (23.5, None)), ('" -2.675 "', (-2.68, None)), ("999.995", (None, "Numeric overflow")),
    ('"abc"', (None, "Invalid value type")), ("true", (None, "Invalid value type")),
    ("null", (None, "Invalid value type")), ("[1]", (None, "Invalid value type")),
])
def test_message_constraints(spark, value, expected):
    t = dt.datetime(2025, 1, 15, 10, 0, 0)
    body = f'{{"sensor_id": "temp_sensor_1", "type": "humidity", "value": {value}, "timestamp": "2025-01-15T10:00:00"}}'
    df = spark.createDataFrame([(None, bytearray(body.encode()), "humidity_data", 0, 0, t)], SENSOR_MESSAGES)
    r = V.enforce_constraints(D.decode_messages(df)).collect()[0]
    assert (r.stored_value, r.error) == expected
    assert r.target_table == "humidity_readings"


def test_motion_needs_boolean(spark):
    t = dt.datetime(2025, 1, 15, 10, 0, 0)
    rows = []
    for i, v in enumerate(["true", "1"]):
        body = f'{{"sensor_id": "motion_sensor_1", "type": "motion", "value": {v}, "timestamp": "2025-01-15T10:00:00"}}'
        rows.append((None, bytearray(body.encode()), "motion_data", 0, i, t))
    df = spark.createDataFrame(rows, SENSOR_MESSAGES)
    got = [(r.stored_value, r.error) for r in V.enforce_constraints(D.decode_messages(df)).orderBy("offset").collect()]
    assert got == [(1.0, None), (None, "Invalid boolean")]


def test_classify_is_literal_substring(spark):
    df = spark.createDataFrame([(x,) for x in ["temp_sensor_１", " humidity_sensor_2", "TEMP_SENSOR_1", "motion_sensor_3", None]],
                               "sensor_id string")
    from casatel.functions.classify import sensor_type_of
    got = [r[0] for r in df.select(sensor_type_of(F.col("sensor_id"))).collect()]
    assert got == ["temperature", "humidity", None, "motion", None]
