"""Both ingest paths decide every record as a plain-Python restatement does."""

from casatel.operators import decode as D
from casatel.operators import ingest as I
from casatel.sources.tables import Tables
from tests import reference_impl as R


def test_message_decode_matches_reference(spark, any_root):
    t = Tables(spark, any_root)
    got = {(r.topic, r.partition, r.offset): (r.sensor_id, r.declared_type, r.timestamp, r.value_kind, r.value_num,
                                              r.value_bool, r.value_text, r.decode_error)
           for r in D.decode_messages(t.sensor_messages).collect()}
    raw = t.sensor_messages.collect()
    assert len(got) == len(raw)
    for m in raw:
        assert got[(m.topic, m.partition, m.offset)] == R.decode_message(m.value), m


def test_message_verdicts_match_reference(spark, any_root):
    t = Tables(spark, any_root)
    registered = {r.sensor_id for r in t.sensors.collect()}
    got = {(r.topic, r.partition, r.offset): (r.outcome, r.error, r.stored_value)
           for r in I.message_verdicts(t.sensor_messages, t.sensors).collect()}
    for m in t.sensor_messages.collect():
        assert got[(m.topic, m.partition, m.offset)] == R.message_verdict(R.decode_message(m.value), registered), m


def test_reading_verdicts_match_reference(spark, any_root):
    t = Tables(spark, any_root)
    registered = {r.sensor_id for r in t.sensors.collect()}
    got = {(r.batch_id, r.position): (r.outcome, r.error, r.stored_value, r.id)
           for r in I.reading_verdicts(t.reading_batches, t.sensors).collect()}
    seen = {}
    for r in t.reading_batches.collect():
        seen[(r.batch_id, r.position)] = r.body
    assert set(got) == set(seen)
    ids = [v[3] for v in got.values() if v[3] is not None]
    assert len(ids) == len(set(ids))
    for key, body in seen.items():
        assert got[key][:3] == R.reading_verdict(R.decode_body(body), registered), (key, body)
        assert (got[key][3] is not None) == (got[key][0] != "quarantined")


def test_batch_ingest_stores_and_quarantines_each_reading_once(spark, any_root):
    import os
    import tempfile

    from casatel.plans import ingest as PI
    from casatel.sources.schemas import QUARANTINE, TABLE_SCHEMAS
    from casatel.sources.store import TableStore

    t = Tables(spark, any_root)
    registered = {r.sensor_id for r in t.sensors.collect()}
    bodies = {(r.batch_id, r.position): r.body for r in t.reading_batches.collect()}
    expected = {k: R.reading_verdict(R.decode_body(b), registered) for k, b in bodies.items()}

    store = os.path.join(tempfile.mkdtemp(prefix="casatel-ingest-"), "store")
    outcomes = PI.ingest_reading_batches(spark, any_root, store)
    got = [(r.batch_id, r.position, r.outcome, r.error) for r in outcomes.collect()]
    assert len(got) == len(bodies) == len({(b, p) for b, p, _, _ in got})

    ts = TableStore(spark, store)
    q = [r for r in ts.read(PI.QUARANTINE, QUARANTINE).collect() if r.source == "reading_batches"]
    rejected = {k: v for k, v in expected.items() if v[0] == "quarantined"}
    assert len(q) == len(rejected)
    for r in q:
        key = (r.batch_id, r.position)
        assert r.raw == bodies[key] and r.error == rejected[key][1], r

    for table, kind in (("temperature_readings", "temperature"), ("humidity_readings", "humidity"),
                        ("motion_events", "motion")):
        n = ts.read(table, TABLE_SCHEMAS[table]).count()
        assert n == sum(1 for v in expected.values() if v[0] == kind), table
