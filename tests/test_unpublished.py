"""The watch on the alerting, stopped and started between batches of invented messages, against a plain loop."""

import json
import random

from builders import at, iso, reading
from thermowatch.sources.messages import MESSAGE_SCHEMA, read_message_stream
from thermowatch.sources.sinks import TableSink
from thermowatch.streaming import jobs as S
from thermowatch.streaming import runner as R

RULES = ("cond_id int, humidity_min double, humidity_max double, temperature_min double, temperature_max double, "
         "code string, message string")


def alert(sensor, second, value) -> bytes:
    return json.dumps({"sensor_id": sensor, "ts": iso(second), "metric": "temperature", "value": value,
                       "threshold": "10.0-30.0", "code": "7", "message": None}).encode()


def test_watch_over_restarts(spark, scratch):
    draw, breaches, alerts = random.Random(4), [], []
    rules = spark.createDataFrame([(1, -999.0, -999.0, 10.0, 30.0, "7", None)], RULES)
    policy = spark.conf.get(R.WATERMARK_POLICY)
    for batch in range(5):
        start, readings, published = 1000 * batch, [], []
        for i in range(60):
            site, sensor, second = draw.choice(["campus", "annex"]), draw.choice([1, 2, None]), start + draw.randrange(1000)
            value = draw.choice([20.0, 35.5, 41.0])
            readings.append((f"{site}_building_sensors", 0, 100 * batch + i, at(second), reading(sensor, second, value, 50.0)))
            if value > 30:
                breaches.append((site, sensor, second, value, 100 * batch + i))
                for delay in draw.choice([[], [-1], [0], [300], [301], [20, 20], [200, 400]]):
                    alerts.append((site, sensor, second, value, second + delay))
        readings += readings[:3]  # landed twice
        breaches += [b for b in breaches if 100 * batch <= b[4] < 100 * batch + 3]
        # Messages land with the batch of their arrival; in the last two batches the alerting is dead.
        alerts = [a for a in alerts if a[4] < 3000]
        for site, sensor, second, value, arrival in alerts:
            if start <= max(arrival, 0) < start + 1000:
                published.append((f"{site}_temperature_alerts", 0, len(published), at(arrival), alert(sensor, second, value)))
        for name, rows in (("readings", readings), ("alerts", published)):
            spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        query = R.start_unpublished_alerts(
            spark, *(read_message_stream(spark, f"{scratch}/{name}") for name in ("readings", "alerts")), rules,
            TableSink(f"{scratch}/out", ()), f"{scratch}/chk", S.AVAILABLE_NOW, delay="10 seconds")
        query.awaitTermination()
        assert query.exception() is None and spark.conf.get(R.WATERMARK_POLICY) == policy
    latest = max(r[3] for r in readings)
    want = sorted((b[4], b[3]) for b in breaches if at(b[2] + 300 + 10) < latest and not any(
        a[:4] == b[:4] and b[2] <= a[4] <= b[2] + 300 for a in alerts))
    got = sorted((r.offset, r.value) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == want and any(offset >= 300 for offset, _ in got)


def test_state_keeps_only_the_last_minutes(spark, scratch):
    """A stuck sensor breaches every ten minutes for four days; one alert in three is missing.  All messages are invented."""
    rules = spark.createDataFrame([(1, -999.0, -999.0, 10.0, 30.0, "7", None)], RULES)
    turns = range(600)
    readings = [("campus_building_sensors", 0, m, at(600 * m), reading(1, 0, 35.5, 50.0)) for m in turns]
    published = [("campus_temperature_alerts", 0, m, at(600 * m + 20), alert(1, 0, 35.5)) for m in turns if m % 3]
    for name, rows in (("readings", readings), ("alerts", published)):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/{name}")
    query = R.start_unpublished_alerts(
        spark, *(read_message_stream(spark, f"{scratch}/{name}") for name in ("readings", "alerts")), rules,
        TableSink(f"{scratch}/out", ()), f"{scratch}/chk", S.AVAILABLE_NOW)
    query.awaitTermination()
    assert query.exception() is None
    assert all(sum(s["numRowsTotal"] for s in p["stateOperators"]) < 10 for p in query.recentProgress)
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [m for m in turns if m % 3 == 0]
