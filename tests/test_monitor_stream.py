"""Running monitor and stopped jobs over several micro-batches, against the batch views."""

import os
import random

import pyarrow.parquet as pq

from builders import at, messages, reading
from conftest import data_dir
from thermowatch.operators import monitor as M
from thermowatch.plans import stream_jobs
from thermowatch.sources.messages import MESSAGE_SCHEMA, read_message_stream
from thermowatch.streaming import jobs as S
from thermowatch.streaming import runner as R


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_monitor_equals_batch_views_after_each_restart(spark, scratch):
    # Invented payloads: numbers, text that looks like one, broken UTF-8, none at all.
    odd = [b"12", b"007", None, b"\xff{", b"", reading(3, 5, 41.0, 85.0)]
    landed = []
    for batch in range(3):
        new = [(topic, 0, 10 * batch + i, at(100 * batch + 7 * i % 40), value) for i, value in enumerate(odd)
               for topic in ("campus_building_sensors", "campus_alerts", "annex_alerts")][batch:]
        landed += new
        spark.createDataFrame(new, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for query in R.start_monitor(spark, read_message_stream(spark, f"{scratch}/in"), f"{scratch}/out", n=4,
                                     checkpoint=f"{scratch}/chk", trigger=S.AVAILABLE_NOW):
            query.awaitTermination()
            assert query.exception() is None
        feeds = M.classify_feed(spark.createDataFrame(landed, MESSAGE_SCHEMA))
        latest, sensors = (spark.read.parquet(f"{scratch}/out/{name}") for name in ("latest", "sensors"))
        assert rows(S.latest_view(latest)) == rows(M.latest_per_feed(feeds, 4).drop("value"))
        assert rows(S.snapshot_view(latest)) == rows(M.monitor_snapshot(feeds, 4))
        assert rows(S.status_view(latest, sensors)) == rows(M.status_summary(feeds))


def test_resumed_job_takes_the_waiting_files_at_once(spark, scratch):
    rules = pq.read_table(f"{data_dir('sf0.001')}/alert_rules.parquet")
    os.makedirs(f"{scratch}/in")
    pq.write_table(rules, f"{scratch}/in/alert_rules.parquet")
    for i in range(16):
        minute = messages(spark, [("campus_building_sensors", 0, i, 60 * i, reading(1, 60 * i, 99.0, 50.0))])
        minute.coalesce(1).write.mode("append").parquet(f"{scratch}/in/sensor_messages.parquet")
    stream_jobs.stream_checkpoint_resume(spark, f"{scratch}/in", base=f"{scratch}/run")
    assert max(int(name) for name in os.listdir(f"{scratch}/run/chk/offsets") if name.isdigit()) < 14
