"""Stored day summaries against exact ranks."""

import datetime as dt
import random

from builders import at
from thermowatch.operators import quantiles as Q

SCHEMA = "prefix string, arrival timestamp, temperature double, humidity double"


def drawn(seed, day, n):
    draw = random.Random(seed)
    return [("a" if i % 3 else "b", at(86_400 * day + draw.randrange(86_400)), draw.gauss(20 + day, 5),
             draw.choice([None, 50.0, 60.0])) for i in range(n)]


def test_ranges_of_days(spark, scratch):
    days = {0: drawn(1, 0, 30_000), 1: drawn(2, 1, 20_000), 3: drawn(3, 3, 3)}
    path = f"{scratch}/summaries"
    for rows in days.values():  # each day is added alone
        Q.add_days(spark.createDataFrame(rows, SCHEMA), path)
    Q.add_days(spark.createDataFrame(days[1], SCHEMA), path)  # a day that is added again is replaced
    summaries = Q.read_summaries(spark, path)
    got = Q.range_quantiles(summaries, Q.trailing_ranges(summaries)).collect()
    assert {(r.last_day - dt.date(2026, 3, 2)).days for r in got} == {0, 1, 3}
    for r in got:
        last = (r.last_day - dt.date(2026, 3, 2)).days
        column = {"temperature": 2, "humidity": 3}[r.metric]
        values = [row[column] for day in (last - 1, last) for row in days.get(day, [])
                  if row[0] == r.prefix and row[column] is not None]
        assert r.readings == len(values) and (r.last_day - r.first_day).days == 1
        for name, share in Q.QUANTILES.items():
            assert r[name] in values
            assert sum(v < r[name] for v in values) / len(values) <= share + 0.01
            assert sum(v <= r[name] for v in values) / len(values) >= share - 0.01


def test_no_days(spark, scratch):
    Q.create(spark, f"{scratch}/summaries")
    Q.create(spark, f"{scratch}/summaries")
    summaries = Q.read_summaries(spark, f"{scratch}/summaries")
    assert Q.range_quantiles(summaries, Q.trailing_ranges(summaries)).count() == 0
