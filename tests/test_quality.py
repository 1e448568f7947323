"""Data-quality reports on small hand-built logs (payloads made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from thermowatch.operators.decode import decode_reading_payloads
from thermowatch.operators.quality import duplicate_deliveries, sensor_data_quality
from thermowatch.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def _msgs(spark, rows):
    return spark.createDataFrame([(t, p, o, T0 + dt.timedelta(seconds=s), v) for t, p, o, s, v in rows],
                                 MESSAGE_SCHEMA)


def test_duplicate_deliveries(spark):
    a = b'{"sensor_id": 1, "ts": "2026-03-02T10:00:00.000Z", "temperature": 1}'
    b = b'{"sensor_id": 2}'
    rows = [("x_building_sensors", 0, 1, 0, a),
            ("x_building_sensors", 0, 1, 0, a),          # landed twice
            ("x_building_sensors", 1, 7, 1, a),          # producer retry, same hour
            ("x_building_sensors", 0, 2, 3700, a),       # retry in the next hour
            ("x_building_sensors", 0, 3, 5, b),
            ("x_building_sensors", 0, 4, 6, None),
            ("x_building_sensors", 0, 5, 7, None),       # tombstones are not retries
            ("y_building_sensors", 0, 1, 8, a)]          # another topic: not a retry
    got = {(r.topic, r.hour.hour): (r.rows, r.repeated_rows, r.redelivered)
           for r in duplicate_deliveries(_msgs(spark, rows)).collect()}
    assert got == {("x_building_sensors", 10): (6, 1, 1), ("x_building_sensors", 11): (1, 0, 1),
                   ("y_building_sensors", 10): (1, 0, 0)}


def test_sensor_data_quality(spark):
    rows = [("x_building_sensors", 0, 1, 0, b'{"sensor_id": 1, "ts": "2026-03-02T10:00:00.000Z", "temperature": 1, "humidity": 2}'),
            ("x_building_sensors", 0, 2, 1, b'{"sensor_id": 1, "ts": "10:00", "temperature": "hot"}'),
            ("x_building_sensors", 0, 3, 2, b"{oops"),
            ("x_building_sensors", 0, 4, 3, None),
            ("x_building_sensors", 0, 5, 4, b'{"sensor_id": "x", "ts": 5}')]  # an object without a metric
    readings = decode_reading_payloads(_msgs(spark, rows), keep_value=True, keep_topic=True)
    readings = readings.withColumn("prefix", F.lit("x")).withColumn("tombstone", F.col("value").isNull())
    got = {r.sensor_id: tuple(r)[3:] for r in sensor_data_quality(readings).collect()}
    assert got == {1: (2, 0, 1, 1, 1, 1), None: (3, 1, 2, 0, 1, 1)}


def test_alert_delay(spark):
    from thermowatch.operators.quality import alert_delay
    rows = [("x_alerts", T0 + dt.timedelta(seconds=65), "2026-03-02T10:00:00.000Z", "2026-03-02T10:01:00.000Z", None),
            ("x_alerts", T0 + dt.timedelta(seconds=90), "2026-03-02T10:00:00.000Z", "2026-03-02T10:01:00.000Z", None),
            ("x_alerts", T0 + dt.timedelta(seconds=90), None, "not a time", None),
            ("x_temperature_alerts", T0 + dt.timedelta(seconds=3), None, None, T0)]
    df = spark.createDataFrame(rows, "topic string, arrival timestamp, window_start string, window_end string, "
                                     "reading_time timestamp")
    got = {r.topic: (r.alerts, r.mean_s, r.max_s) for r in alert_delay(df).collect()}
    assert got == {"x_alerts": (2, 17.5, 30.0), "x_temperature_alerts": (1, 3.0, 3.0)}
