"""Live jobs run to completion over landed topics, and their audited outcome.

Stateless and aggregating streams (reading alerts, feed counts, distinct
sensors, latest-N views) are run for real: the landed message files are read
as a file stream, processed with ``available_now`` into sinks under a fresh
run folder inside the cluster's checkpoint folder, and the sinks are read
back.  Their checkpoints stay beside them, so a second run with the same
folder resumes instead of repeating.

Window jobs use ``streaming.arrival_windows``, so a replay of the landed topic
closes the same windows as a job that was triggered every 30 seconds.  At the end
of a replay two empty messages let time pass, as later traffic would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators import alerts as A
from thermowatch.operators.decode import decode_readings
from thermowatch.operators.encode import reading_alert_messages, window_alert_messages
from thermowatch.operators.monitor import FEEDS
from thermowatch.plans.alert_jobs import reading_rules, window_rules
from thermowatch.plans.monitor_jobs import run_alert_archive
from thermowatch.plans.tables import ALERT_MESSAGES, SENSOR_MESSAGES, idle_cores, table_path
from thermowatch.session import checkpoint_root, ensure_utc
from thermowatch.sources.messages import MESSAGE_SCHEMA, read_message_stream, readings_topic
from thermowatch.sources.sinks import TableSink, write_messages
from thermowatch.streaming import arrival_windows as W
from thermowatch.streaming import jobs as S
from thermowatch.streaming.runner import publish_alert_log, start_monitor, start_unpublished_alerts


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's outputs and checkpoints, in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/thermowatch-runs/{job}-{uuid.uuid4().hex}"


def _stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A landed table replayed as a file stream, spread like a batch read.

    See ``plans.tables.spread``; large landed tables stream split by split.
    """
    ensure_utc(spark)
    path = table_path(folder, table)
    stream = read_message_stream(spark, path)
    cores = idle_cores(spark.read.parquet(path))
    return stream.repartition(cores) if cores else stream


def _run(query) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


# --- window jobs ----------------------------------------------------------------

def stored_readings(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Readings of one site, decoded by a live stream into a table."""
    base = run_folder(spark, "readings")
    _run(S.start(decode_readings(_stream(spark, folder, SENSOR_MESSAGES), prefix), TableSink(f"{base}/readings", ()),
                 f"{base}/chk", trigger=S.AVAILABLE_NOW))
    return spark.read.parquet(f"{base}/readings")


def replay_windows(spark: SparkSession, messages: DataFrame, base: str, prefix: str = "campus",
                   sheets: DataFrame | None = None, stop_early: bool = False) -> DataFrame:
    """Windows and slots of the running window job over a message stream, read back from its table under ``base``.

    With the same ``base`` a later run resumes from its checkpoint.  ``stop_early``
    stops the job after its first micro-batch, in the middle of the topic;
    otherwise the replay runs to its end and two later slots pass, each with an
    empty message, so that all windows behind the watermark close.
    """
    pulse = f"{base}/pulse"
    beats = spark.createDataFrame([], MESSAGE_SCHEMA)
    table = TableSink(f"{base}/windows", ())

    def run(trigger: str):
        rows = W.arrival_window_stream(messages.unionByName(read_message_stream(spark, pulse)), prefix, sheets)
        return S.start(rows, table, f"{base}/chk", trigger)

    beats.write.mode("append").parquet(pulse)
    if stop_early:
        query = run("0 seconds")
        while query.isActive and not query.recentProgress:
            query.awaitTermination(1)
        query.stop()
        _run(query)
        return spark.read.parquet(table.path)
    _run(run(S.AVAILABLE_NOW))
    done = spark.read.parquet(table.path)
    last = done.where("kind = 'slot'").agg(F.max("number")).first()[0]
    if last is not None:
        later = spark.range(1, 3).select(
            F.lit(readings_topic(prefix)).alias("topic"), F.lit(0).alias("partition"), (-F.col("id")).alias("offset"),
            F.timestamp_seconds((F.col("id") + last) * 30).alias("timestamp"), F.lit(None).cast("binary").alias("value"))
        later.coalesce(1).write.mode("append").parquet(pulse)
        _run(run(S.AVAILABLE_NOW))
    return spark.read.parquet(table.path)


def _replayed(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return replay_windows(spark, _stream(spark, folder, SENSOR_MESSAGES), run_folder(spark, "windows"), prefix)


def stream_sliding_append(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Windows the live job closes, once each, with the means of the readings that came in time."""
    return W.closed_windows(_replayed(spark, folder, prefix)).drop("rules")


def stream_window_alerts(spark: SparkSession, folder: str, prefix: str = "campus",
                         match: str = "outside") -> DataFrame:
    """Window alerts a live job publishes over the whole readings topic."""
    return A.window_rule_join(stream_sliding_append(spark, folder, prefix), window_rules(spark, folder), match)


def stream_checkpoint_resume(spark: SparkSession, folder: str, prefix: str = "campus",
                             base: str | None = None) -> DataFrame:
    """Window alerts of a live job that is stopped after a micro-batch and started again from its checkpoint.

    Until it is stopped the job takes one landed file at a time, so the rest of the
    topic is left for the second start, which takes it at once; open windows wait in
    the checkpoint.
    """
    base = base or run_folder(spark, "resumed")
    first = read_message_stream(spark, table_path(folder, SENSOR_MESSAGES), max_files_per_trigger=1)
    replay_windows(spark, first, base, prefix, stop_early=True)
    windows = W.closed_windows(replay_windows(spark, _stream(spark, folder, SENSOR_MESSAGES), base, prefix))
    return A.window_rule_join(windows, window_rules(spark, folder))


def stream_rule_changes(spark: SparkSession, folder: str, sheets: str, prefix: str = "campus",
                        base: str | None = None) -> DataFrame:
    """Live window alerts that follow the dated rule sheets in the folder ``sheets``, published to ``{prefix}_alerts``."""
    base = base or run_folder(spark, "rule-changes")
    rows = replay_windows(spark, _stream(spark, folder, SENSOR_MESSAGES), base, prefix, W.read_sheet_stream(spark, sheets))
    windows = spark.readStream.schema(rows.schema).parquet(f"{base}/windows")
    alerts = S.window_alert_message_stream(W.sheet_alerts(W.closed_windows(windows)), prefix, with_fields=True)
    _run(S.start(alerts, TableSink(f"{base}/topic"), f"{base}/topic-chk", S.AVAILABLE_NOW))
    return spark.read.schema(alerts.schema).parquet(f"{base}/topic").select(*A.WINDOW_ALERT_COLUMNS)


def stream_late_data(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Readings the 10-second watermark discards from windows, with their lateness."""
    return W.dropped_readings(stored_readings(spark, folder, prefix), W.late_cutoffs(_replayed(spark, folder, prefix)))


def stream_fanout(spark: SparkSession, folder: str, prefix: str = "campus", base: str | None = None) -> DataFrame:
    """Window alerts delivered to two outputs: an alert log table and the alerts topic.

    The alerts are computed once, into the log; a live stream publishes the
    rows of the log to the topic table, whose messages keep the alert columns.
    """
    base = base or run_folder(spark, "fanout")
    stream_window_alerts(spark, folder, prefix).write.mode("errorifexists").parquet(f"{base}/log")
    log = spark.read.parquet(f"{base}/log")
    _run(publish_alert_log(spark, f"{base}/log", log.schema, TableSink(f"{base}/topic"), f"{base}/chk", prefix,
                           S.AVAILABLE_NOW))
    topic = spark.read.schema(S.window_alert_message_stream(log, prefix, with_fields=True).schema).parquet(f"{base}/topic")
    return log.select(F.lit("log").alias("output"), *A.WINDOW_ALERT_COLUMNS).unionByName(
        topic.select(F.lit("topic").alias("output"), *A.WINDOW_ALERT_COLUMNS))


# --- streams run for real -----------------------------------------------------

def stream_reading_alerts(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Per-reading alerts of the live job, written to a topic-partitioned table."""
    base = run_folder(spark, "reading-alerts")
    rules = reading_rules(spark, folder)
    alerts = S.reading_alert_stream(_stream(spark, folder, SENSOR_MESSAGES), rules, prefix)
    _run(S.start(S.reading_alert_message_stream(alerts, with_fields=True), TableSink(f"{base}/out"), f"{base}/chk",
                 trigger=S.AVAILABLE_NOW))
    return spark.read.parquet(f"{base}/out").select(*A.READING_ALERT_COLUMNS)


def unpublished_alerts(spark: SparkSession, folder: str, further_alerts: str | None = None,
                       base: str | None = None) -> DataFrame:
    """Breaches of all sites for which no alert message arrived within 5 minutes.

    ``further_alerts`` is a folder with more landed alert messages.  After the replay
    an empty message lets time pass; breaches whose 5 minutes the readings topics
    don't cover are left out, as an alert may still come.
    """
    base = base or run_folder(spark, "unpublished-alerts")
    readings, alerts = (_stream(spark, folder, table) for table in (SENSOR_MESSAGES, ALERT_MESSAGES))
    if further_alerts:
        alerts = alerts.unionByName(read_message_stream(spark, further_alerts))
    pulse, out = f"{base}/pulse", TableSink(f"{base}/out", ())
    spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("append").parquet(pulse)
    readings = readings.unionByName(read_message_stream(spark, pulse))
    rules = reading_rules(spark, folder)

    def run() -> None:
        _run(start_unpublished_alerts(spark, readings, alerts, rules, out, f"{base}/chk", S.AVAILABLE_NOW))

    run()
    latest = spark.read.parquet(table_path(folder, SENSOR_MESSAGES)).agg(F.max("timestamp").alias("latest"))
    later = latest.where("latest is not null").select(
        F.lit(readings_topic("pulse")).alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        (F.col("latest") + F.expr("interval 1 day")).alias("timestamp"), F.lit(None).cast("binary").alias("value"))
    later.write.mode("append").parquet(pulse)
    run()
    return spark.read.parquet(out.path).join(F.broadcast(latest), F.expr("arrival + interval 5 minutes < latest")).drop("latest")


def _site_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, SENSOR_MESSAGES).unionByName(_stream(spark, folder, ALERT_MESSAGES))


def stream_feed_counts(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Running per-feed counts; feeds without messages read 0."""
    base = run_folder(spark, "feed-counts")
    name = "feed_counts_" + base.rsplit("-", 1)[-1]
    _run(S.start(S.feed_count_stream(_site_stream(spark, folder), prefix), S.MemorySink(name),
                 f"{base}/chk", trigger=S.AVAILABLE_NOW, output_mode="complete"))
    counts = {r["feed"]: r["messages"] for r in spark.table(name).collect()}
    return spark.createDataFrame([(f, int(counts.get(f, 0))) for f in FEEDS], "feed string, messages long")


def stream_distinct_sensors(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Distinct sensors seen on the live readings topic, none ever expiring."""
    base = run_folder(spark, "sensors")
    _run(S.start(S.new_sensor_stream(_stream(spark, folder, SENSOR_MESSAGES), prefix),
                 TableSink(f"{base}/out", partition_by=()), f"{base}/chk", trigger=S.AVAILABLE_NOW))
    return spark.read.parquet(f"{base}/out").agg(F.count_distinct("sensor_id").alias("sensors"))


def stream_latest_per_feed(spark: SparkSession, folder: str, prefix: str = "campus", n: int = 15) -> DataFrame:
    """Latest-N view per feed kept by the live job with bounded state."""
    base = run_folder(spark, "latest")
    _run(S.start(S.latest_per_feed_stream(_site_stream(spark, folder), prefix, n),
                 TableSink(f"{base}/out", partition_by=()), f"{base}/chk", trigger=S.AVAILABLE_NOW))
    return S.latest_view(spark.read.parquet(f"{base}/out")).select(
        "feed", "rank", "topic", "partition", "offset", "arrival", "payload")


def stream_monitor(spark: SparkSession, folder: str, prefix: str = "campus", base: str | None = None) -> DataFrame:
    """Status row of the running monitor, from the tables that also hold its latest-N views."""
    base = base or run_folder(spark, "monitor")
    for query in start_monitor(spark, _site_stream(spark, folder), base, prefix, checkpoint=f"{base}/chk",
                               trigger=S.AVAILABLE_NOW):
        _run(query)
    return S.status_view(spark.read.parquet(f"{base}/latest"), spark.read.parquet(f"{base}/sensors"))


# --- sinks --------------------------------------------------------------------

def window_alert_sink(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Window alerts written as messages to the alerts topic table, read back."""
    from thermowatch.plans.alert_jobs import window_alerts
    base = run_folder(spark, "window-alert-sink")
    write_messages(window_alert_messages(window_alerts(spark, folder, prefix), prefix), TableSink(base))
    return spark.read.parquet(base).select("topic", "value")


def routed_alert_sink(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Reading alerts written to their metric's topic partition, read back."""
    from thermowatch.plans.alert_jobs import reading_alerts
    base = run_folder(spark, "routed-alert-sink")
    write_messages(reading_alert_messages(reading_alerts(spark, folder, prefix)), TableSink(base))
    return spark.read.parquet(base).select("topic", "value")


def alert_archive(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Every alert message of the site archived in a topic-partitioned table."""
    return run_alert_archive(spark, folder, run_folder(spark, "archive"), prefix)


def late_rows_per_batch(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Readings the watermark drops in each 30-second slot of arrival of a live job."""
    late = stream_late_data(spark, folder, prefix)
    return late.groupBy(F.window("arrival", "30 seconds").start.alias("batch_start")).agg(F.count("*").alias("rows_dropped"))
