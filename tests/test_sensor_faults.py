"""Level shifts, twin sensors and biases against plain computations, on small invented readings."""

import random
from decimal import Decimal
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from builders import at
from thermowatch.operators import bias, levels, twins

READING = "prefix string, sensor_id long, arrival timestamp, event_time timestamp, temperature double, humidity double"
HOUR = 3600


def table(spark, rows):
    return spark.createDataFrame([(p, s, at(a), None if e is None else at(e), t, h) for p, s, a, e, t, h in rows], READING)


def moved(seed, n):
    """Three days of readings; sensor 1 rises for good, 2 falls for good, 3 comes back, 4 stays."""
    draw, rows = random.Random(seed), []
    for _ in range(n):
        sensor, second = draw.choice([1, 1, 2, 3, 4, None]), draw.randrange(72 * HOUR)
        step = {1: 6.1, 2: -4.3, 3: 9.0 if second < 40 * HOUR else 0.0}.get(sensor, 0.0) if second > 30 * HOUR else 0.0
        value = None if draw.random() < 0.1 else float(f"{20 + step + draw.choice([0, 0.1, 0.25, 1.7]):.2f}")
        rows.append((draw.choice("ab"), sensor, second, None, value, None))
    return rows + rows[:30]


@pytest.mark.parametrize("seed,n", [(1, 3000), (2, 60), (3, 0)])
def test_level_shifts(spark, seed, n):
    rows, lines, want = moved(seed, n), {}, {}
    for site, sensor, second, _, value, _ in rows:
        if None not in (sensor, value):
            lines.setdefault((site, sensor), {}).setdefault(second // HOUR, []).append(Decimal(repr(value)))
    for key, hours in lines.items():
        level = {hour: median(values) for hour, values in sorted(hours.items())}
        base = median(v for hour, v in level.items() if hour < min(level) + 24)
        for direction, sign in (("up", 1), ("down", -1)):
            total, since = 0, None
            for hour in (h for h in level if h >= min(level) + 24):
                since = hour if total == 0 else since
                total = max(0, total + sign * (level[hour] - base) - 2)
            if total > 48:
                want[(*key, direction)] = (at(since * HOUR).replace(tzinfo=None), float(base), float(total))
    got = levels.level_shifts(levels.hourly_levels(table(spark, rows))).collect()
    assert {(r.prefix, r.sensor_id, r.direction): (r.since, r.base, r.excess) for r in got} == want
    assert len(got) == len(want) and (n < 3000 or {s for _, s, _ in want} == {1, 2})


def test_sums_return_to_exactly_zero(spark):
    # The distance 2.1 - 0.1 equals the slack as decimals; as binary numbers it would leave a trace in the sum.
    values = [0.1] * 24 + [2.1] * 5 + [90.1]
    rows = [("a", 1, i * HOUR, None, v, None) for i, v in enumerate(values)]
    found = levels.level_shifts(levels.hourly_levels(table(spark, rows))).first()
    assert (found.since, found.excess) == (at(29 * HOUR).replace(tzinfo=None), 88.0)


def doubled(seed, sensors):
    """Readings of sensors, each with a second id that misses some; all ids share a few common points."""
    draw, rows = random.Random(seed), []
    for sensor in range(sensors):
        missing = draw.choice([0, 0.05, 0.1, 0.15, 0.3])
        for _ in range(draw.choice([1, 5, 60, 200])):
            point = (draw.randrange(86_400), draw.choice([20.5, 21.0, None, draw.randrange(99) / 4]), draw.randrange(50) / 4)
            rows.append((draw.choice("aab") if sensor % 7 == 0 else "a", sensor, 0, *point))
            if draw.random() >= missing:
                rows.append((rows[-1][0], sensor + 1000, 0, *point))
        rows += [("a", sensor, 0, minute * 60, 0.0, 0.0) for minute in range(draw.randrange(4))]
    return rows + rows[:50]


@pytest.mark.parametrize("seed,sensors", [(1, 40), (2, 3), (3, 0)])
@pytest.mark.parametrize("percent", [80, 60])
def test_sensor_twins(spark, seed, sensors, percent):
    rows, points, want = doubled(seed, sensors), {}, {}
    for site, sensor, _, second, temperature, humidity in rows:
        if temperature is not None:
            points.setdefault((site, sensor), set()).add((second // 60, temperature, humidity))
    for (a, mine), (b, other) in combinations(sorted(points.items()), 2):
        shared, either = len(mine & other), len(mine | other)
        if a[0] == b[0] and 100 * shared >= percent * either:
            want[(*a, b[1])] = (shared, pytest.approx(shared / either))
    got = twins.sensor_twins(twins.ranked_points(table(spark, rows)), percent).collect()
    assert {(r.prefix, r.sensor_a, r.sensor_b): (r.shared, r.similarity) for r in got} == want
    assert len(got) == len(want) and (sensors < 40 or len(want) > 10)


def exact_biases(values):
    """Least-squares biases of (sensor, hour, value) rows, weighted to a sum of 0 in each group of comparable sensors."""
    sensors, hours = sorted({v[0] for v in values}), sorted({v[1] for v in values})
    model = np.zeros((len(values), len(sensors) + len(hours)))
    for i, (sensor, hour, _) in enumerate(values):
        model[i, sensors.index(sensor)] = model[i, len(sensors) + hours.index(hour)] = 1
    found = dict(zip(sensors, np.linalg.lstsq(model, np.array([v[2] for v in values]), rcond=None)[0]))
    group = {s: s for s in sensors}
    for _ in sensors:
        for hour in hours:
            met = {s for s, h, _ in values if h == hour}
            group |= dict.fromkeys(met, min(group[s] for s in met))
    for name in set(group.values()):
        rest = np.mean([found[s] for s, _, _ in values if group[s] == name])
        found |= {s: found[s] - rest for s in sensors if group[s] == name}
    return found


@pytest.mark.parametrize("n", [60, 1, 0])
def test_sensor_bias(spark, scratch, n):
    # Sensors 0 to 7 are linked hour by hour in a chain, 20 and 21 only to each other; 30 is alone.
    draw = random.Random(n)
    places = [(s, s + late) for s in range(8) for late in (0, 1)] + [(20, 50), (21, 50), (30, 60), (30, 61)]
    rows = [("a", *place) for place in places[:n]] + [(draw.choice("ab"), *draw.choice(places)) for _ in range(n)]
    rows = [(p, s, h * HOUR + draw.randrange(HOUR), None, draw.choice([None, 20.0 + s, 900.5]), 50.0 + h) for p, s, h in rows]
    rows += [("a", None, 0, None, 1.0, 1.0)]
    bias.hourly_sums(table(spark, rows)).write.parquet(f"{scratch}/hours")
    got = bias.sensor_bias(spark.read.parquet(f"{scratch}/hours"), scratch).collect()
    want = {}
    for site in "ab":
        for metric, column in (("temperature", 4), ("humidity", 5)):
            values = [(r[1], r[2] // HOUR, r[column]) for r in rows if r[0] == site and None not in (r[1], r[column])]
            if values:
                want |= {(site, metric, s): (pytest.approx(b, abs=1e-6), sum(v[0] == s for v in values))
                         for s, b in exact_biases(values).items()}
    assert {(r.prefix, r.metric, r.sensor_id): (r.bias, r.readings) for r in got} == want and len(got) == len(want)
