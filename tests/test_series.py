"""Time series of sensors against plain loops, on small invented readings with ties, repeats and nulls."""

import random

import pytest
from pyspark.sql import functions as F

from builders import at
from thermowatch.operators import series

READING = ("prefix string, sensor_id int, event_time timestamp, arrival timestamp, partition int, offset long, "
           "temperature double, humidity double")


def seconds(moment):
    return None if moment is None else (moment - at(0).replace(tzinfo=None)).total_seconds()


def drawn(seed, n=300, span=86_400):
    """Rows (site, sensor, event second or None, arrival second, partition, offset, temperature, humidity)."""
    draw = random.Random(seed)
    rows = [(draw.choice("ab"), draw.choice([1, 1, 1, 2, None]), draw.choice([draw.randrange(0, span, 150), None,
             *[draw.randrange(0, span, 150)] * 8]), draw.randrange(99), draw.randrange(2), i,
             draw.choice([None, 20.5, float(draw.randrange(40))]), draw.choice([None, 50.0, 61.25])) for i in range(n)]
    return rows + rows[:20]


def table(spark, rows):
    return spark.createDataFrame([(p, s, None if t is None else at(t), at(a), *rest) for p, s, t, a, *rest in rows], READING)


def points(rows, column):
    """Values per (site, sensor) and second; different numbers at one time as their mean."""
    found = {}
    for row in rows:
        if None not in (row[1], row[2], row[column]):
            found.setdefault((row[0], row[1]), {}).setdefault(row[2], set()).add(row[column])
    return {key: sorted((t, sum(v) / len(v)) for t, v in line.items()) for key, line in found.items()}


@pytest.mark.parametrize("seed,n", [(1, 300), (2, 40), (3, 0)])
def test_time_weighted_averages(spark, seed, n):
    rows = drawn(seed, n)
    want = {}
    for metric, column in enumerate((6, 7)):
        for (site, _), line in points(rows, column).items():
            for (t, value), after in zip(line, [t for t, _ in line[1:]] + [10**9]):
                end = min(after, t + 1800)
                for start in range(t // 30 * 30 - 30, end, 30):
                    held = min(end, start + 60) - max(t, start)
                    if held > 0:
                        sums = want.setdefault((site, start), [[0, 0], [0, 0]])[metric]
                        sums[0] += held * value
                        sums[1] += held
    got = series.time_weighted_averages(table(spark, rows)).collect()
    assert len(got) == len(want)
    for r in got:
        sums = want[r.prefix, seconds(r.window_start)]
        assert seconds(r.window_end) - seconds(r.window_start) == 60
        assert [r.t_avg, r.h_avg] == [pytest.approx(s / w) if w else None for s, w in sums]


def test_busy_sensor_counts_like_a_quiet_one(spark):
    rows = [("a", 1, t, t, 0, t, 30.0, None) for t in range(0, 600, 2)] + [("a", 2, 0, 0, 0, 1, 10.0, None)]
    got = series.time_weighted_averages(table(spark, rows)).where(F.col("window_start") == F.lit(at(300))).first()
    assert (got.t_avg, got.h_avg) == (20.0, None)


@pytest.mark.parametrize("seed,n", [(4, 300), (5, 0)])
def test_regular_series(spark, seed, n):
    rows = drawn(seed, n, 2 * 86_400)
    lines = [points(rows, column) for column in (6, 7)]

    def value(line, mark):
        before = [p for p in line if p[0] <= mark]
        after = [p for p in line if p[0] > mark]
        if before and before[-1][0] == mark:
            return before[-1][1]
        if not before or not after or after[0][0] - before[-1][0] > 1800:
            return None
        (t, v), (u, w) = before[-1], after[0]
        return pytest.approx(v + (w - v) * (mark - t) / (u - t))

    days = {(r[0], r[1], r[2] // 86_400) for r in rows if None not in r[1:3]}
    want = {(site, sensor, mark): [value(line.get((site, sensor), []), mark) for line in lines]
            for site, sensor, day in days for mark in range(day * 86_400, (day + 1) * 86_400, 300)}
    got = series.regular_series(table(spark, rows)).collect()
    assert len(got) == len(want)
    for r in got:
        assert [r.temperature, r.humidity] == want[r.prefix, r.sensor_id, seconds(r.mark)]


def test_number_of_partitions_follows_the_caller(spark):
    rows = table(spark, drawn(9))
    assert series.following_values(rows, 1800 * series.SECOND, 24).rdd.getNumPartitions() == 24
    plain, dealt = (series.time_weighted_averages(rows, parts=parts).collect() for parts in (None, 24))
    assert {(r.prefix, r.window_start): pytest.approx(r.t_avg) for r in plain} == {(r.prefix, r.window_start): r.t_avg for r in dealt}


def test_regular_series_reads_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = table(spark, drawn(10, 100))
    assert series.regular_series(rows.mapInArrow(counted, rows.schema), parts=4).count() % 288 == 0
    assert seen.value == 120


@pytest.mark.parametrize("seed,n", [(6, 200), (7, 0)])
def test_alert_context(spark, seed, n):
    rows, draw = drawn(seed, n, 3 * 86_400), random.Random(seed)
    alerts = [(draw.choice("abc"), draw.choice([1, 2, 3, None]), draw.choice([None, *(draw.randrange(0, 3 * 86_400, 150)
              for _ in range(9))]), i) for i in range(150)]
    alerts += [(*r[:3], 1000 + i) for i, r in enumerate(rows[:50])] + alerts[:5]
    want = []
    for site, sensor, t, number in alerts:
        earlier = [r for r in rows if None not in (sensor, t, r[2]) and r[:2] == (site, sensor) and r[2] < t]
        last = max(earlier, key=lambda r: r[2:6], default=None)
        want.append((number, *((last[2], last[6], last[7]) if last else (None, None, None))))
    table_of_alerts = spark.createDataFrame([(p, s, None if t is None else at(t), i) for p, s, t, i in alerts],
                                            "prefix string, sensor_id int, alerted_at timestamp, offset long")
    got = series.alert_context(table_of_alerts, table(spark, rows))
    assert got.columns == ["prefix", "sensor_id", "alerted_at", "offset", "read_at", "temperature", "humidity"]
    assert sorted(map(repr, want)) == sorted(repr((r.offset, r.read_at and int(seconds(r.read_at)), r.temperature, r.humidity))
                                             for r in got.collect())
