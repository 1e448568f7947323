"""Sliding window averages against a brute-force computation."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from builders import at
from thermowatch.operators.windows import sliding_averages

UTC = dt.timezone.utc


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = []
    for i in range(n):
        t = base + dt.timedelta(milliseconds=rnd.randrange(0, 15 * 60 * 1000))
        temp = None if i % 11 == 0 else round(rnd.uniform(-5, 45), 2)
        hum = None if i % 7 == 0 else round(rnd.uniform(0, 100), 2)
        rows.append((i % 5, t, temp, hum))
    rows.append((9, dt.datetime(1969, 12, 31, 23, 59, 45, tzinfo=UTC), 1.0, 2.0))
    rows.append((9, None, 3.0, 4.0))
    rows += rows[:5]
    return rows


def _brute(rows, length, slide, keyed=False):
    acc = {}
    for k, t, temp, hum in rows:
        if t is None:
            continue
        us = int(t.timestamp() * 1_000_000)
        p = us // (slide * 1_000_000)
        for j in range(length // slide):
            key = (k if keyed else None, (p - j) * slide)
            a = acc.setdefault(key, [0, Decimal(0), 0, Decimal(0)])
            if temp is not None:
                a[0] += 1
                a[1] += Decimal(repr(temp))
            if hum is not None:
                a[2] += 1
                a[3] += Decimal(repr(hum))
    return {k: (float(a[1]) / a[0] if a[0] else None, float(a[3]) / a[2] if a[2] else None) for k, a in acc.items()}


def _df(spark, rows):
    return spark.createDataFrame(rows, "sensor_id int, event_time timestamp, temperature double, humidity double")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-12 * max(1, abs(b)))


def _check(got, want):
    assert set(got) == set(want)
    for k in want:
        assert _close(got[k][0], want[k][0]) and _close(got[k][1], want[k][1]), k


def test_minute_windows_match_brute_force(spark):
    rows = _rows()
    got = {(None, int(r.window_start.replace(tzinfo=UTC).timestamp())): (r.t_avg, r.h_avg)
           for r in sliding_averages(_df(spark, rows)).collect()}
    _check(got, _brute(rows, 60, 30))


def test_per_key_hourly_windows_match_brute_force(spark):
    rows = _rows(seed=5)
    got = {(r.sensor_id, int(r.window_start.replace(tzinfo=UTC).timestamp())): (r.t_avg, r.h_avg)
           for r in sliding_averages(_df(spark, rows), "1 hour", "30 minutes", keys=("sensor_id",)).collect()}
    _check(got, _brute(rows, 3600, 1800, keyed=True))


def test_window_bounds_and_membership(spark):
    rows = _rows(n=50)
    out = sliding_averages(_df(spark, rows)).collect()
    for r in out:
        assert (r.window_end - r.window_start).total_seconds() == 60
        assert int(r.window_start.replace(tzinfo=UTC).timestamp()) % 30 == 0


def test_pane_plan_equals_spark_window_expansion(spark):
    rows = _rows(seed=11)
    df = _df(spark, rows)
    mine = sorted((r.window_start, round(r.t_avg or -1e9, 9), round(r.h_avg or -1e9, 9))
                  for r in sliding_averages(df).collect())
    w = df.where("event_time is not null").groupBy(F.window("event_time", "60 seconds", "30 seconds")).agg(
        F.avg("temperature").alias("t"), F.avg("humidity").alias("h"))
    spark_rows = sorted((r.window.start, round(r.t if r.t is not None else -1e9, 9),
                         round(r.h if r.h is not None else -1e9, 9)) for r in w.collect())
    assert mine == spark_rows


def test_length_not_multiple_of_slide_falls_back(spark):
    rows = _rows(n=80)
    got = {(None, int(r.window_start.replace(tzinfo=UTC).timestamp())): (r.t_avg, r.h_avg)
           for r in sliding_averages(_df(spark, rows), "45 seconds", "30 seconds").collect()}
    want = {}
    for k, t, temp, hum in rows:
        if t is None:
            continue
        s = int(t.timestamp() // 30) * 30
        for start in (s, s - 30):
            if start <= t.timestamp() < start + 45:
                a = want.setdefault((None, start), [[], []])
                if temp is not None:
                    a[0].append(temp)
                if hum is not None:
                    a[1].append(hum)
    want = {k: (sum(v[0]) / len(v[0]) if v[0] else None, sum(v[1]) / len(v[1]) if v[1] else None)
            for k, v in want.items()}
    _check(got, want)


def test_results_ignore_partitioning(spark):
    rows = _rows(seed=17)
    a = sorted(tuple(r) for r in sliding_averages(_df(spark, rows).repartition(1)).collect())
    b = sorted(tuple(r) for r in sliding_averages(_df(spark, rows).repartition(7)).collect())
    assert a == b


def test_windows_of_many_keys_dealt_by_key_and_time(spark):
    draw = random.Random(8)
    rows = [(draw.choice([1, 1, 1, 2, 3]), at(draw.choice([draw.randrange(9000), 3599, 3600, 3570])),
             draw.choice([None, 20.1, 30.7]), 50.0) for _ in range(500)]
    df = _df(spark, rows)
    for length in ("60 seconds", "2 hours"):
        plain, dealt = (sliding_averages(df, length, keys=("sensor_id",), parts=parts) for parts in (None, 24))
        assert sorted(map(str, plain.collect())) == sorted(map(str, dealt.collect()))
    assert dealt.rdd.getNumPartitions() == 24
