"""Monitoring views: feeds, counts, latest messages, flags and display columns."""


from pyspark.sql import functions as F

from builders import messages, reading
from thermowatch.functions.formats import display_ts, round2, window_label
from thermowatch.operators import monitor as M
from thermowatch.operators.decode import decode_readings


def test_status_counts_and_distinct_sensors(spark):
    rows = [("campus_building_sensors", 0, i, i, v) for i, v in enumerate(
        [reading(1, 0, 20.0, 50.0), reading(1, 1, 20.0, 50.0), reading(2, 2, 20.0, 50.0),
         b'{"sensor_id": null}', b'{"sensor_id": "3"}', None])]
    rows.append(("Campus_building_sensors", 0, 9, 9, reading(4, 9, 1.0, 1.0)))
    rows.append(("annex_alerts", 0, 10, 10, b"{}"))
    cls = M.classify_feed(messages(spark, rows))
    status = M.status_summary(cls).collect()[0]
    assert tuple(status) == (6, 0, 0, 0, 2)
    counts = {r.feed: r.messages for r in M.feed_counts(cls).collect()}
    assert counts == {"raw": 6, "temp_alerts": 0, "hum_alerts": 0, "spark_alerts": 0}
    assert M.distinct_sensors(decode_readings(messages(spark, rows))).collect()[0].sensors == 2


def test_latest_n_by_arrival_not_event_time(spark):
    rows = [("campus_alerts", i % 2, 100 - i, i, ('{"t_avg": %d}' % i).encode()) for i in range(20)]
    rows.append(("campus_alerts", 1, 81, 19, b'{"t_avg": 19}'))
    rows.append(("campus_humidity_alerts", 0, 1, 0, b"\xff{}"))
    cls = M.classify_feed(messages(spark, rows))
    latest = M.latest_per_feed(cls, 15).where(F.col("feed") == "spark_alerts").orderBy("rank").collect()
    assert len(latest) == 15
    assert [r.rank for r in latest] == list(range(1, 16))
    assert [r.offset for r in latest[:3]] == [81, 81, 82]
    assert latest[-1].offset == 94
    hum = M.latest_per_feed(cls, 15).where(F.col("feed") == "hum_alerts").collect()
    assert hum[0].payload == "�{}"


def test_comfort_flag_limits_are_strict(spark):
    vals = [reading(1, 0, 40.0, 20.0), reading(1, 1, 40.01, 80.0), reading(1, 2, None, 80.01),
            reading(1, 3, 12.0, 19.99), reading(1, 4, None, None)]
    got = [(r.temp_flag, r.hum_flag) for r in M.comfort_flags(decode_readings(messages(spark, vals))).orderBy("offset").collect()]
    assert got == [(False, False), (True, False), (False, True), (False, True), (False, False)]


def test_display_helpers(spark):
    df = spark.createDataFrame([("2024-08-18T16:08:00.000+03:00", "a", "b", 2.675), ("short", None, "b", -2.675),
                                (None, "a", None, 1.005)], "ts string, s string, e string, x double")
    got = df.select(display_ts(F.col("ts")), window_label(F.col("s"), F.col("e")), round2(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [("2024-08-18 16:08:00", "a → b", 2.68), ("short", None, -2.68),
                                       (None, None, 1.01)]


def test_snapshot_decodes_each_feed_by_its_shape(spark):
    rows = [("campus_building_sensors", 0, 1, 1, reading(5, 0, 41.0, 85.0)),
            ("campus_temperature_alerts", 0, 2, 2, b'{"sensor_id": 5, "ts": "2026-03-02T00:00:00.000Z", "metric": "temperature",'
                                                   b' "value": 41.0, "threshold": "0.0-40.0", "code": "1", "message": "hot",'
                                                   b' "temperature": "not mine"}'),
            ("campus_alerts", 0, 3, 3, b'{"window":{"start":"s","end":"e"},"t_avg":2.675,"h_avg":1,"code":"9","message":"m",'
                                       b'"timestamp":"t","sensor_id":"ignored"}')]
    snap = {r.feed: r for r in M.monitor_snapshot(M.classify_feed(messages(spark, rows)), 15).collect()}
    assert set(snap) == {"raw", "temp_alerts", "spark_alerts"}
    raw = snap["raw"]
    assert (raw.sensor_id, raw.temp_flag, raw.hum_flag, raw.ts_display) == (5, True, True, "2026-03-02 00:00:00")
    alert = snap["temp_alerts"]
    assert (alert.metric, alert.value, alert.temperature, alert.temp_flag) == ("temperature", 41.0, None, False)
    win = snap["spark_alerts"]
    assert (win.window_label, win.t_avg, win.h_avg, win.emitted, win.sensor_id) == ("s → e", 2.68, 1.0, "t", None)
    decoded = {r.feed: r.corrupt for r in M.decode_feeds(M.classify_feed(messages(spark, rows))).collect()}
    assert decoded == {"raw": False, "temp_alerts": False, "spark_alerts": False}
