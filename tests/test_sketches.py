"""Sketch-based distinct sensors against exact counts."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from test_streaming import ARROW
from thermowatch.plans.alert_jobs import all_site_readings
from thermowatch.plans.monitor_jobs import approx_distinct_sensors


def _exact(spark, folder):
    r = all_site_readings(spark, folder).where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    return {(x.prefix, x.hour): x.n for x in r.groupBy("prefix", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count_distinct("sensor_id").alias("n")).collect()}


def test_small_sets_are_exact(spark):
    for sf in ("sf0.001", "odd"):
        got = {(r.prefix, r.hour): r.sensors for r in approx_distinct_sensors(spark, data_dir(sf)).collect()}
        assert got == _exact(spark, data_dir(sf))


def test_large_fleet_within_bounds(spark, scratch):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(30000):
        sensor = i % 5000 if i < 20000 else 100000 + i % 50
        t = base + dt.timedelta(seconds=i % 3600 + (3600 if i >= 20000 else 0))
        value = json.dumps({"sensor_id": sensor, "ts": t.isoformat(timespec="milliseconds"),
                            "temperature": 20.0, "humidity": 50.0}).encode()
        rows.append({"topic": "north_building_sensors", "partition": 0, "offset": i, "timestamp": t, "value": value})
    folder = os.path.join(scratch, "fleet")
    os.makedirs(folder)
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW), os.path.join(folder, "sensor_messages.parquet"))
    got = {r.hour.hour: r.sensors for r in approx_distinct_sensors(spark, folder).collect()}
    assert abs(got[0] - 5000) / 5000 < 0.05
    assert got[1] == 50
