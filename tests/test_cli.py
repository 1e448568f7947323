"""The command-line entry point drives batch and live jobs."""

import os

from conftest import data_dir
from thermowatch import cli


def test_batch_window_alerts(spark, scratch):
    cli._batch(cli.parser().parse_args(["window-alerts", "--tables", data_dir("sf0.001"), "--out", scratch]), spark)
    rows = spark.read.parquet(scratch)
    assert rows.count() > 0 and {r.topic for r in rows.select("topic").distinct().collect()} == {"campus_alerts"}


def test_live_reading_alerts_available_now(spark, scratch):
    args = cli.parser().parse_args(["live-reading-alerts", "--source", os.path.join(data_dir("sf0.001"),
                                    "sensor_messages.parquet"), "--rules", os.path.join(data_dir("sf0.001"),
                                    "alert_rules.parquet"), "--out", f"{scratch}/out", "--checkpoint",
                                    f"{scratch}/chk", "--trigger", "available_now"])
    cli._live(args, spark)
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() > 0
    assert {r.topic for r in got.select("topic").distinct().collect()} <= {"campus_temperature_alerts",
                                                                          "campus_humidity_alerts"}
