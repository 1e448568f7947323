"""Values and rows that must not be lost or altered on the way (all made up for the tests)."""

import datetime as dt
import glob
import logging
import os
import shutil

import pytest
from builders import at, messages, reading
from pyspark.sql import functions as F

from thermowatch.functions.formats import shortest_decimal
from thermowatch.operators.decode import decode_readings
from thermowatch.operators.windows import sliding_averages
from thermowatch.plans.monitor_jobs import run_alert_archive
from thermowatch.sources.messages import read_message_stream
from thermowatch.sources.rules import SHEET_SCHEMA, rejected_rules, report_rejected, rules_scan, rules_scan_lenient
from thermowatch.sources.sinks import TableSink
from thermowatch.streaming import jobs


def averages(spark, values):
    rows = [(at(s), v, None) for s, v in values]
    df = spark.createDataFrame(rows, "event_time timestamp, temperature double, humidity double")
    return {int(r.window_start.timestamp() - at(0).timestamp()): r.t_avg for r in sliding_averages(df).collect()}


def test_small_values_keep_their_digits(spark):
    assert averages(spark, [(1, 3e-11)])[0] == 3e-11
    assert averages(spark, [(1, 20.00000000004)])[0] == 20.00000000004


def test_an_overflowing_pane_is_not_left_out(spark):
    found = averages(spark, [(1, 6e27), (2, 6e27), (31, 20.0)])
    assert found[0] == pytest.approx(4e27) and found[30] == 20.0


def test_thresholds_read_back(spark):
    values = [1e-20, 1e21, 1.5e-7, 12345678.25, 1e7, -2.5e10, 0.1, 30.0, -0.00012, 1.2345678901234567e17]
    texts = [r.t for r in spark.createDataFrame([(v,) for v in values], "x double").select(shortest_decimal(F.col("x")).alias("t")).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)
    assert texts[:4] == ["0.00000000000000000001", "1000000000000000000000.0", "0.00000015", "12345678.25"]


@pytest.mark.parametrize("cell", ["nan", "inf", "-Infinity", "5d", "0x1p3", "1e999", "."])
def test_only_plain_numbers_are_bounds(spark, cell):
    sheet = spark.createDataFrame([("1", cell, "80", "-999", "-999", "c", "m")], SHEET_SCHEMA)
    assert rules_scan(sheet).first().humidity_min is None
    assert rules_scan_lenient(sheet).count() == 0 and rejected_rules(sheet).count() == 1


def test_every_skipped_rule_is_reported(spark, caplog):
    sheet = spark.createDataFrame([(str(i), "abc", "80", "1e1", " +2.5 ", "c", "m") for i in range(150)], SHEET_SCHEMA)
    with caplog.at_level(logging.WARNING):
        assert report_rejected(sheet) == 150
    assert sum("skipped rule row:" in r.getMessage() for r in caplog.records) == 150


def test_payloads_that_close_the_wrapper_are_corrupt(spark):
    rows = [b'{"sensor_id":1}],"x":[', b'{"sensor_id":1}],"~end":1} x', b'{"sensor_id":1,"note":"a ] b"}', b'{"sensor_id":1,"l":[1]}']
    found = decode_readings(messages(spark, rows)).orderBy("offset").collect()
    assert [(r.corrupt, r.sensor_id) for r in found] == [(True, None), (True, None), (False, 1), (False, 1)]


def test_archive_keeps_earlier_days(spark, scratch):
    for day in (1, 2):
        rows = [("campus_alerts", 0, 10 * day + i, 86400 * day, reading(i, 0, 1, 1)) for i in range(3)]
        messages(spark, rows).coalesce(1).write.parquet(f"{scratch}/written{day}")
        os.mkdir(f"{scratch}/day{day}")
        shutil.copy(glob.glob(f"{scratch}/written{day}/part-*")[0], f"{scratch}/day{day}/alert_messages.parquet")
    for day in (1, 2, 2):
        archive = run_alert_archive(spark, f"{scratch}/day{day}", f"{scratch}/archive")
        assert archive.count() == (3 if day == 1 else 6)
    assert {r.arrival.date() for r in archive.collect()} == {dt.date(2026, 3, 3), dt.date(2026, 3, 4)}


def test_latest_view_keeps_number_like_payloads(spark, scratch):
    for batch, payloads in enumerate([[b"12", b"007"], [None, b"\xff1"]]):
        rows = [("campus_alerts", 0, 10 * batch + i, 60 * batch + i, p) for i, p in enumerate(payloads)]
        messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = jobs.latest_per_feed_stream(read_message_stream(spark, f"{scratch}/in"), n=3)
        jobs.start(stream, TableSink(f"{scratch}/out", ()), f"{scratch}/chk", jobs.AVAILABLE_NOW).awaitTermination()
    view = jobs.latest_view(spark.read.parquet(f"{scratch}/out")).orderBy("rank").collect()
    assert [(r.offset, r.payload) for r in view] == [(11, "�1"), (10, None), (1, "007")]
