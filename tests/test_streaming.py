"""Live jobs over file streams: equal to their batch forms, across restarts and late data."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from builders import EPOCH, at, iso
from thermowatch.operators import alerts as A
from thermowatch.operators import monitor as M
from thermowatch.operators.decode import decode_readings
from thermowatch.sources.messages import MESSAGE_SCHEMA, read_message_stream
from thermowatch.sources.rules import RULE_SCHEMA
from thermowatch.sources.sinks import TableSink
from thermowatch.streaming import jobs as S

ARROW = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                   ("timestamp", pa.timestamp("us", tz="UTC")), ("value", pa.binary())])

# Four micro-batches (arrival slot, event second, temperature): the third
# batch moves the watermark to 190 s, so the late reading at 10 s is dropped
# from both its windows while the one at 125 s is kept.
LATE_BATCHES = [[(0, 5, 20), (0, 30, 40), (0, 65, 60)], [(1, 130, 10)], [(2, 200, 10)],
                [(3, 10, 99), (3, 125, 30), (3, 175, 50)]]


def _msg(slot, offset, t, v, topic="campus_building_sensors"):
    value = json.dumps({"sensor_id": 1 + offset % 2, "ts": iso(t), "temperature": v, "humidity": 50.0}).encode()
    return {"topic": topic, "partition": 0, "offset": offset, "timestamp": at(slot * 30 + 1), "value": value}


def _write_batches(folder, batches, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=first):
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _late_rows():
    out, off = [], 0
    for batch in LATE_BATCHES:
        rows = []
        for slot, t, v in batch:
            rows.append(_msg(slot, off, t, v))
            off += 1
        out.append(rows)
    return out


def _secs(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds())


def _run_windows(spark, src, base):
    q = S.start(S.window_average_stream(read_message_stream(spark, src, max_files_per_trigger=1)),
                TableSink(f"{base}/out", ()), f"{base}/chk", trigger=S.AVAILABLE_NOW)
    q.awaitTermination()
    return q


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, scratch):
    batches = _late_rows()
    _write_batches(f"{scratch}/src", batches[:2])
    _run_windows(spark, f"{scratch}/src", scratch)
    _write_batches(f"{scratch}/src", batches[2:], first=2)
    _run_windows(spark, f"{scratch}/src", scratch)
    out = sorted((_secs(r.window_start), r.t_avg) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert out == [(-30, 20.0), (0, 30.0), (30, 50.0), (60, 60.0), (90, 20.0), (120, 30.0)]


def test_window_alert_stream_matches_rules(spark, scratch):
    _write_batches(f"{scratch}/src", _late_rows())
    rules = spark.createDataFrame([(1, None, None, None, 25.0, "hot", "too hot")], RULE_SCHEMA)
    alerts = S.window_alert_stream(read_message_stream(spark, f"{scratch}/src", 1), rules)
    q = S.start(S.window_alert_message_stream(alerts), TableSink(f"{scratch}/out"), f"{scratch}/chk",
                trigger=S.AVAILABLE_NOW)
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").collect()
    payloads = sorted(json.loads(r.value)["window"]["start"] for r in got)
    assert payloads == ["2026-03-02T00:00:00.000Z", "2026-03-02T00:00:30.000Z", "2026-03-02T00:01:00.000Z",
                        "2026-03-02T00:02:00.000Z"]
    assert {r.topic for r in got} == {"campus_alerts"}


def test_reading_alert_stream_resumes_without_repeats(spark, scratch):
    batches = _late_rows()
    rules = spark.createDataFrame([(1, 0.0, 100.0, 15.0, 45.0, "c", "band")], RULE_SCHEMA)

    def run():
        stream = read_message_stream(spark, f"{scratch}/src", 1)
        q = S.start(S.reading_alert_message_stream(S.reading_alert_stream(stream, rules), with_fields=True),
                    TableSink(f"{scratch}/out"), f"{scratch}/chk", trigger=S.AVAILABLE_NOW)
        q.awaitTermination()

    _write_batches(f"{scratch}/src", batches[:1])
    run()
    run()
    _write_batches(f"{scratch}/src", batches[1:], first=1)
    run()
    got = sorted((r.ts, r.value) for r in spark.read.parquet(f"{scratch}/out").collect())
    table = spark.createDataFrame([tuple(r.values()) for b in batches for r in b], MESSAGE_SCHEMA)
    want = sorted((r.ts, r.value) for r in A.reading_rule_join(decode_readings(table), rules).collect())
    assert got == want and len(got) == 5


def test_monitor_streams_equal_batch_views(spark, scratch):
    rows = [_msg(i, i, i, 20.0 + i) for i in range(6)]
    rows += [_msg(i, 100 + i, i, 1.0, topic="campus_alerts") for i in range(3)]
    rows += [_msg(0, 200, 0, 1.0, topic="annex_alerts")]
    batches = [rows[0:4], rows[4:7], rows[7:]]
    _write_batches(f"{scratch}/src", batches)
    stream = read_message_stream(spark, f"{scratch}/src", 1)
    q = S.start(S.latest_per_feed_stream(stream, n=2), TableSink(f"{scratch}/latest", ()), f"{scratch}/chk1",
                trigger=S.AVAILABLE_NOW)
    q.awaitTermination()
    q = S.start(S.feed_count_stream(read_message_stream(spark, f"{scratch}/src", 1)), S.MemorySink("test_feeds"),
                f"{scratch}/chk2", trigger=S.AVAILABLE_NOW, output_mode="complete")
    q.awaitTermination()
    q = S.start(S.new_sensor_stream(read_message_stream(spark, f"{scratch}/src", 1)),
                TableSink(f"{scratch}/sensors", ()), f"{scratch}/chk3", trigger=S.AVAILABLE_NOW)
    q.awaitTermination()
    table = spark.createDataFrame([tuple(r.values()) for b in batches for r in b], MESSAGE_SCHEMA)
    cls = M.classify_feed(table)
    want = sorted(tuple(r) for r in M.latest_per_feed(cls, 2).drop("value").collect())
    got = sorted(tuple(r) for r in S.latest_view(spark.read.parquet(f"{scratch}/latest")).collect())
    assert got == want and len(got) == 4
    snap = sorted(repr(tuple(r)) for r in S.snapshot_view(spark.read.parquet(f"{scratch}/latest")).collect())
    assert snap == sorted(repr(tuple(r)) for r in M.monitor_snapshot(cls, 2).collect())
    counts = {r.feed: r.messages for r in spark.table("test_feeds").collect()}
    assert counts == {"raw": 6, "spark_alerts": 3}
    assert spark.read.parquet(f"{scratch}/sensors").count() == 2
