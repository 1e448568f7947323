"""Ready-to-run live jobs over file streams, and the typed-readings writer."""

import json
import os

from builders import at, reading
from test_streaming import ARROW, _late_rows, _write_batches
from thermowatch.operators.decode import decode_readings, quarantine
from thermowatch.plans.monitor_jobs import run_decode_readings
from thermowatch.sources.messages import MESSAGE_SCHEMA, read_message_stream
from thermowatch.sources.sinks import TableSink
from thermowatch.streaming import jobs as S
from thermowatch.streaming import runner as R

import pyarrow as pa
import pyarrow.parquet as pq


def _rules_csv(folder):
    path = os.path.join(folder, "rules.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n")
        f.write("1,-999,-999,-999,25,hot,too hot\n")
    return path


def test_fanout_outputs_are_equal_bags(spark, scratch):
    _write_batches(f"{scratch}/src", _late_rows())
    stream = read_message_stream(spark, f"{scratch}/src", 1)
    queries = R.start_window_alert_fanout(spark, stream, _rules_csv(scratch), TableSink(f"{scratch}/log"),
                                          TableSink(f"{scratch}/topic"), checkpoint=f"{scratch}/chk",
                                          trigger=S.AVAILABLE_NOW)
    for q in queries:
        q.awaitTermination()
    log = sorted(r.window_start.isoformat() for r in spark.read.parquet(f"{scratch}/log").collect())
    topic = sorted(json.loads(r.value)["window"]["start"][:19] for r in spark.read.parquet(f"{scratch}/topic").collect())
    assert len(log) == 4 and log == topic


def test_archive_is_exactly_once_across_restarts(spark, scratch):
    rows = [{"topic": t, "partition": 0, "offset": i, "timestamp": None, "value": b"{}" if i % 3 else None}
            for i, t in enumerate(["campus_alerts", "campus_temperature_alerts", "campus_humidity_alerts",
                                   "campus_building_sensors", "annex_alerts"] * 2)]
    import datetime as dt
    for r in rows:
        r["timestamp"] = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    os.makedirs(f"{scratch}/src")
    pq.write_table(pa.Table.from_pylist(rows[:5], schema=ARROW), f"{scratch}/src/a.parquet")

    def run():
        q = R.start_alert_archive(spark, read_message_stream(spark, f"{scratch}/src"), TableSink(f"{scratch}/arch"),
                                  checkpoint=f"{scratch}/chk", trigger=S.AVAILABLE_NOW)
        q.awaitTermination()

    run()
    run()
    pq.write_table(pa.Table.from_pylist(rows[5:], schema=ARROW), f"{scratch}/src/b.parquet")
    run()
    got = spark.read.parquet(f"{scratch}/arch")
    assert got.count() == 6
    assert sorted(r.topic for r in got.select("topic").distinct().collect()) == [
        "campus_alerts", "campus_humidity_alerts", "campus_temperature_alerts"]


def test_typed_readings_and_quarantine(spark, scratch):
    rows = [{"topic": "campus_building_sensors", "partition": 0, "offset": i, "timestamp": None, "value": v}
            for i, v in enumerate([reading(1, 0, 20.0, 50.0), b"{oops", None, b'{"sensor_id": "7"}'])]
    import datetime as dt
    for r in rows:
        r["timestamp"] = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW), f"{folder}/sensor_messages.parquet")
    run_decode_readings(spark, folder, f"{scratch}/typed", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/typed").count() == 4
    q = sorted((r.offset, r.raw_text) for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert q == [(1, "{oops"), (3, '{"sensor_id": "7"}')]


def test_quarantine_keeps_exact_bytes(spark):
    # Made-up payload that is not valid UTF-8.
    row = ("campus_building_sensors", 2, 7, at(0), b"{\xff oops")
    found = quarantine(decode_readings(spark.createDataFrame([row], MESSAGE_SCHEMA), keep_value=True)).first()
    assert (found.topic, found.partition, found.offset, bytes(found.value)) == (row[0], row[1], row[2], row[4])


def test_run_until_stopped_stops_on_event(spark, scratch):
    import threading
    _write_batches(f"{scratch}/src", _late_rows()[:1])
    stream = read_message_stream(spark, f"{scratch}/src", 1)
    q = R.start_reading_alerts(spark, stream, None, TableSink(f"{scratch}/out"), checkpoint=f"{scratch}/chk",
                               trigger="1 second")
    stop = threading.Event()
    threading.Timer(8.0, stop.set).start()
    R.run_until_stopped([q], stop, poll_s=0.2)
    assert not q.isActive
    got = spark.read.parquet(f"{scratch}/out").select("metric", "threshold").collect()
    assert {(r.metric, r.threshold) for r in got} == {("temperature", "40.0-9999.0")}


def test_site_window_alerts_stream_routes_by_site(spark, scratch):
    from test_streaming import _msg
    rows = [_msg(0, 0, 5, 30.0), _msg(0, 1, 6, 20.0, topic="annex_building_sensors"),
            _msg(0, 2, 7, 99.0, topic="campus_alerts")]
    late = [_msg(5, 3, 200, 10.0), _msg(5, 4, 200, 10.0, topic="annex_building_sensors")]
    _write_batches(f"{scratch}/src", [rows, late])
    q = R.start_site_window_alerts(spark, read_message_stream(spark, f"{scratch}/src", 1), _rules_csv(scratch),
                                   TableSink(f"{scratch}/out"), checkpoint=f"{scratch}/chk", trigger=S.AVAILABLE_NOW)
    q.awaitTermination()
    got = sorted((r.topic, json.loads(r.value)["t_avg"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("campus_alerts", 30.0), ("campus_alerts", 30.0)]


def test_failed_sink_write_fails_the_job(spark, scratch):
    from thermowatch.plans import alert_jobs
    from conftest import data_dir
    blocker = os.path.join(scratch, "not-a-folder")
    with open(blocker, "w") as f:
        f.write("x")
    try:
        alert_jobs.run_window_alerts(spark, data_dir("sf0.001"), TableSink(os.path.join(blocker, "alerts")))
        raise AssertionError("a failed write must raise")
    except AssertionError:
        raise
    except Exception:
        pass


def test_restart_picks_up_edited_rules(spark, scratch):
    batches = _late_rows()
    rules = os.path.join(scratch, "rules.csv")

    def write_rules(max_t):
        with open(rules, "w", encoding="utf-8") as f:
            f.write("id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n")
            f.write(f"1,-999,-999,0,{max_t},hot,too hot\n")

    def run():
        q = R.start_reading_alerts(spark, read_message_stream(spark, f"{scratch}/src", 1), rules,
                                   TableSink(f"{scratch}/out"), checkpoint=f"{scratch}/chk", trigger=S.AVAILABLE_NOW)
        q.awaitTermination()

    write_rules(50)
    _write_batches(f"{scratch}/src", batches[:1])
    run()
    write_rules(15)
    _write_batches(f"{scratch}/src", batches[1:], first=1)
    run()
    got = sorted((r.value, r.threshold) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(30.0, "0.0-15.0"), (50.0, "0.0-15.0"), (60.0, "0.0-50.0"), (99.0, "0.0-15.0")]
