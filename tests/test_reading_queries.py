"""Queries over raw batch readings, each against a plain-Python restatement
over the distinct readings (copies of a reading count once)."""

import collections
import datetime as dt

from casatel.plans import ingest as PI
from casatel.plans import quality as PQ
from casatel.sources.tables import Tables
from tests import reference_impl as R


def _readings(spark, root):
    """(batch_id, position) -> (received_at, decoded fields) over distinct readings."""
    out = {}
    for r in Tables(spark, root).reading_batches.collect():
        out[(r.batch_id, r.position)] = (r.received_at, R.decode_body(r.body))
    return out


def test_validate_readings(spark, any_root):
    expected = set()
    for (b, p), (_, d) in _readings(spark, any_root).items():
        st, err = R.validate(d)
        expected.add((b, p, d[0], st, err is None, err))
    got = [tuple(r) for r in PQ.validate_readings(spark, any_root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_quality_counters(spark, any_root):
    counts = {t: [0, 0, 0, 0] for t in ("temperature", "humidity", "motion")}
    for _, d in _readings(spark, any_root).values():
        st, err = R.validate(d)
        if st is None or d[5] is not None:
            continue
        c = counts[st]
        if err is None:
            c[0] += 1
        elif err == "Invalid value type":
            c[1] += 1
        elif err == "Missing required fields":
            c[2] += 1
        elif err.startswith("Value out of range"):
            c[3] += 1
    got = {r.sensor_type: [r.total_readings, r.invalid_readings, r.missing_values, r.out_of_range_values]
           for r in PQ.quality_counters(spark, any_root).collect()}
    assert got == counts


def test_check_registered_and_classify(spark, any_root):
    registered = {r.sensor_id for r in Tables(spark, any_root).sensors.collect()}
    readings = _readings(spark, any_root)
    orphans = set()
    for (b, p), (_, d) in readings.items():
        st, err = R.validate(d)
        if err is None and d[0] not in registered:
            orphans.add((b, p, d[0], st))
    got = [tuple(r) for r in PQ.check_registered(spark, any_root).collect()]
    assert len(got) == len(set(got)) and set(got) == orphans

    ids = {d[0] for _, d in readings.values() if d[0] is not None}
    got = {r.sensor_id: r.sensor_type for r in PQ.classify_sensor(spark, any_root).collect()}
    assert got == {i: R.sensor_type(i) for i in ids}


def test_quarantine_summary_reading_part(spark, any_root):
    registered = {r.sensor_id for r in Tables(spark, any_root).sensors.collect()}
    expected = collections.Counter()
    for received_at, d in _readings(spark, any_root).values():
        outcome, err, _ = R.reading_verdict(d, registered)
        if outcome == "quarantined":
            expected[(err, received_at.date())] += 1
    got = {(r.error, r.day): r.records
           for r in PI.quarantine_summary(spark, any_root).where("source = 'reading_batches'").collect()}
    assert expected and got == dict(expected)


def test_room_hourly_temperature(spark, any_root):
    sensors = {r.sensor_id: r.location for r in Tables(spark, any_root).sensors.collect()}
    since = dt.datetime(2025, 2, 1) - dt.timedelta(hours=24)
    groups = collections.defaultdict(list)
    for _, d in _readings(spark, any_root).values():
        outcome, _, value = R.reading_verdict(d, set(sensors))
        if outcome == "temperature" and d[1] >= since:
            groups[(d[0], d[1].replace(minute=0, second=0, microsecond=0))].append(value)
    got = {(r.sensor_id, r.hour): (r.location, r.avg_value, r.min_value, r.max_value)
           for r in PI.room_hourly_temperature(spark, any_root).collect()}
    assert groups and set(got) == set(groups)
    for key, values in groups.items():
        location, avg, lo, hi = got[key]
        assert location == sensors[key[0]]
        assert (lo, hi) == (min(values), max(values))
        assert abs(avg - sum(values) / len(values)) < 1e-9
