"""Runs, rolling windows and running sums against brute-force Python loops.

Bucket sizes are made tiny so runs and windows cross many buckets.
"""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casatel.operators import alerts as AL
from casatel.operators import monitoring as M
from casatel.operators.runs import consecutive_runs
from casatel.operators.sequences import trailing_window, with_rank, with_running_sums
from casatel.sources.schemas import VALUE_READINGS
from casatel.sources.tables import Tables
from tests import reference_impl as R


def _by_key(rows, key, order):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    for k in groups:
        groups[k].sort(key=lambda r: tuple(r[c] for c in order))
    return groups


def _expected_sustained(rows, limit, minutes):
    out = set()
    for sid, rs in _by_key([r for r in rows if r["sensor_id"] is not None], "sensor_id", ["timestamp", "id"]).items():
        for first, last, n, run in R.runs(
            rs, lambda r: float(r["value"]) > limit,
            lambda a, b: (b["timestamp"] - a["timestamp"]) >= dt.timedelta(minutes=minutes),
        ):
            out.add((sid, first["timestamp"], last["timestamp"], n, max(float(r["value"]) for r in run)))
    return out


@pytest.mark.parametrize("bucket", ["hour", "day", "month"])
def test_sustained_alerts_whole_table(spark, sf001, bucket):
    temp = Tables(spark, sf001).temperature_readings
    got = {tuple(r) for r in AL.sustained_alerts(temp, 30.0, 5.0, bucket=bucket).collect()}
    expected = _expected_sustained([r.asDict() for r in temp.collect()], 30.0, 5.0)
    assert got == expected
    assert len(got) > 0


def test_sustained_alert_fixture(spark):
    # Made-up readings for the test: 31 each minute 10:00-10:05; the second
    # sensor is broken by 29 at 10:03.
    base = dt.datetime(2025, 1, 15, 10, 0)
    rows = []
    for i in range(6):
        rows.append((i + 1, "temp_sensor_1", 31.0, base + dt.timedelta(minutes=i), None))
        rows.append((100 + i, "temp_sensor_2", 29.0 if i == 3 else 31.0, base + dt.timedelta(minutes=i), None))
    import decimal
    df = spark.createDataFrame([(a, b, decimal.Decimal(str(c)), d, e) for a, b, c, d, e in rows], VALUE_READINGS)
    got = AL.sustained_alerts(df, 30.0, 5.0, bucket="minute").collect()
    assert [(r.sensor_id, r.readings) for r in got] == [("temp_sensor_1", 6)]


def test_consecutive_runs_across_tiny_buckets(spark):
    # Alternating patterns over ids 0..199 in two keys, buckets of 3 rows.
    data = []
    for key in ("a", "b"):
        for i in range(200):
            flag = (i % 7) < 4 if key == "a" else (i // 13) % 2 == 0
            data.append((key, i, flag))
    df = spark.createDataFrame(data, "k string, i long, f boolean")
    got = consecutive_runs(df, ["k"], ["i"], F.col("f"), F.floor(F.col("i") / 3),
                           {"lo": ("min", "i"), "hi": ("max", "i"), "first_i": ("first", "i")})
    got = {(r.k, r.lo, r.hi, r.rows, r.first_i) for r in got.collect()}
    expected = set()
    for key in ("a", "b"):
        rs = [d for d in data if d[0] == key]
        for first, last, n, _ in R.runs(rs, lambda r: r[2], lambda a, b: True):
            expected.add((key, first[1], last[1], n, first[1]))
    assert got == expected


def test_rank_and_running_sums(spark):
    data = [("r1" if i % 3 else "r2", i * 2 + (i % 5), i % 11) for i in range(500)]
    df = spark.createDataFrame(data, "k string, o long, x long")
    ranked = with_rank(df, ["k"], ["o"], F.floor(F.col("o") / 17))
    summed = with_running_sums(df, ["k"], ["o"], F.floor(F.col("o") / 17), {"cum": F.col("x")})
    exp_rank, exp_sum = {}, {}
    for k, rs in _by_key([dict(k=a, o=b, x=c) for a, b, c in data], "k", ["o"]).items():
        total = 0
        for i, r in enumerate(rs):
            total += r["x"]
            exp_rank[(k, r["o"])] = i + 1
            exp_sum[(k, r["o"])] = total
    assert {(r.k, r.o): r._rank for r in ranked.collect()} == exp_rank
    assert {(r.k, r.o): r.cum for r in summed.collect()} == exp_sum


def test_trailing_window_with_halo(spark):
    data = [("k1" if i % 4 else "k2", i, float(i % 13)) for i in range(700)]
    df = spark.createDataFrame(data, "k string, o long, x double")
    got = trailing_window(df, ["k"], ["o"], F.floor(F.col("o") / 50), 10,
                          {"s": F.sum("x"), "n": F.count(F.lit(1))}, rank_bucket_rows=16)
    got = {(r.k, r.o): (r.s, r.n) for r in got.collect()}
    exp = {}
    for k, rs in _by_key([dict(k=a, o=b, x=c) for a, b, c in data], "k", ["o"]).items():
        for i, r in enumerate(rs):
            win = rs[max(0, i - 9): i + 1]
            exp[(k, r["o"])] = (sum(w["x"] for w in win), len(win))
    assert got == exp


def test_monitoring_matches_brute_force(spark, sf001):
    log = Tables(spark, sf001).batch_metrics
    rows = {(r.run_id, r.batch_id): r.asDict() for r in log.collect()}
    perf = {(r.run_id, r.batch_id): r for r in M.rolling_performance(log).collect()}
    cum = {(r.run_id, r.batch_id): r for r in M.cumulative_throughput(log).collect()}
    assert set(perf) == set(rows) == set(cum)
    for run, rs in _by_key(list(rows.values()), "run_id", ["batch_id"]).items():
        # The run starts the first batch's processing_time before its finished_at.
        first = rs[0]
        stored = 0
        for i, r in enumerate(rs):
            win = rs[max(0, i - 99): i + 1]
            elapsed = (r["finished_at"] - first["finished_at"]).total_seconds() + first["processing_time"]
            p = perf[(run, r["batch_id"])]
            assert p.avg_processing_time == pytest.approx(sum(w["processing_time"] for w in win) / len(win))
            assert p.avg_batch_size == pytest.approx(sum(w["batch_size"] for w in win) / len(win))
            assert p.error_total == sum(w["error_count"] for w in win)
            size = sum(w["batch_size"] for w in win)
            assert p.readings_per_second == pytest.approx(size / elapsed if elapsed else 0.0, rel=1e-6)
            stored += r["batch_size"] - r["error_count"]
            c = cum[(run, r["batch_id"])]
            assert c.stored_so_far == stored
            assert c.elapsed_seconds == pytest.approx(elapsed, abs=1e-6)

    alerts = {(r.run_id, r.first_batch_id, r.last_batch_id, r.batches) for r in M.latency_alerts(log).collect()}
    exp = set()
    for run, rs in _by_key(list(rows.values()), "run_id", ["batch_id"]).items():
        for first, last, n, _ in R.runs(rs, lambda r: r["processing_time"] > 1.0,
                                        lambda a, b: b["finished_at"] - a["finished_at"] >= dt.timedelta(minutes=2)):
            exp.add((run, first["batch_id"], last["batch_id"], n))
    assert alerts == exp
