"""Ready-to-run live jobs: start, keep running, stop on request.

Each ``start_*`` function wires a message stream (see
``sources.messages.read_kafka_stream`` / ``read_message_stream``) to its
sinks with one checkpoint location per query, by default under the shared
checkpoint folder and named after the job and site, so a restart with the
same arguments resumes where the previous run stopped.  Sinks are Kafka
(``KafkaSink``) or topic-partitioned tables (``TableSink``); a failed write
fails the micro-batch, which is retried from the checkpoint.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from thermowatch.functions.json_fields import display_text
from thermowatch.session import checkpoint_root, ensure_utc
from thermowatch.sources.messages import alert_topics, on_topics
from thermowatch.sources.rules import read_rule_sheet, rules_fallback, rules_scan, rules_scan_lenient
from thermowatch.sources.sinks import TableSink
from thermowatch.streaming import arrival_windows as W
from thermowatch.streaming import jobs as S

WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def default_checkpoint(spark: SparkSession, job: str, prefix: str) -> str:
    return f"{checkpoint_root(spark)}/{job}-{prefix}"


def run_until_stopped(queries: list[StreamingQuery], stop_event: threading.Event | None = None,
                      poll_s: float = 0.5) -> None:
    """Block until a query fails or ``stop_event`` is set, then stop all queries.

    Without an event this waits for termination (a failure or an external
    stop).  A query failure is raised after the others are stopped.
    """
    try:
        while True:
            if stop_event is not None and stop_event.is_set():
                break
            if any(not q.isActive for q in queries):
                break
            if stop_event is None:
                queries[0].awaitTermination(poll_s * 10)
            else:
                time.sleep(poll_s)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def start_window_alerts(spark: SparkSession, messages: DataFrame, rules_path: str, sink, prefix: str = "campus",
                        checkpoint: str | None = None, trigger: str = "30 seconds", match: str = "outside",
                        **window) -> StreamingQuery:
    """Watermarked sliding-window alerts published to ``{prefix}_alerts``.

    The rule sheet is read when the query starts; restart to pick up edits.
    """
    ensure_utc(spark)
    rules = rules_scan(read_rule_sheet(spark, rules_path))
    alerts = S.window_alert_stream(messages, rules, prefix, match, **window)
    return S.start(S.window_alert_message_stream(alerts, prefix), sink,
                   checkpoint or default_checkpoint(spark, "window-alerts", prefix), trigger)


def start_dated_window_alerts(spark: SparkSession, messages: DataFrame, sheets: str, sink, prefix: str = "campus",
                              checkpoint: str | None = None, trigger: str = "30 seconds") -> StreamingQuery:
    """Window alerts that follow the dated rule sheets in the folder ``sheets``, also those added while this runs.

    Add sheets with ``arrival_windows.publish_rule_sheet``; a window is checked
    against the sheet in force at its end.
    """
    ensure_utc(spark)
    rows = W.arrival_window_stream(messages, prefix, W.read_sheet_stream(spark, sheets))
    alerts = W.sheet_alerts(W.closed_windows(rows))
    return S.start(S.window_alert_message_stream(alerts, prefix, with_fields=isinstance(sink, TableSink)), sink,
                   checkpoint or default_checkpoint(spark, "dated-window-alerts", prefix), trigger)


def start_site_window_alerts(spark: SparkSession, messages: DataFrame, rules_path: str, sink,
                             checkpoint: str | None = None, trigger: str = "30 seconds") -> StreamingQuery:
    """Window alerts of every site in one query, each to its site's alerts topic."""
    ensure_utc(spark)
    rules = rules_scan(read_rule_sheet(spark, rules_path))
    return S.start(S.site_window_alert_stream(messages, rules), sink,
                   checkpoint or default_checkpoint(spark, "window-alerts", "all-sites"), trigger)


def start_window_alert_fanout(spark: SparkSession, messages: DataFrame, rules_path: str, log: TableSink,
                              topic_sink, prefix: str = "campus", checkpoint: str | None = None,
                              trigger: str = "30 seconds") -> list[StreamingQuery]:
    """Window alerts delivered to an alert log table and to the alerts topic.

    One query keeps the windows and writes the log; a second one reads the log
    and publishes each new row, so both outputs hold the same alerts however
    the input was cut into micro-batches, also after a restart.
    """
    ensure_utc(spark)
    base = checkpoint or default_checkpoint(spark, "window-alert-fanout", prefix)
    rules = rules_scan(read_rule_sheet(spark, rules_path))
    alerts = S.window_alert_stream(messages, rules, prefix)
    log_rows = alerts.withColumn("emitted_at", F.current_timestamp())
    q_log = S.start(log_rows, TableSink(log.path, ()), f"{base}/log", trigger)
    if trigger == S.AVAILABLE_NOW:
        q_log.awaitTermination()
    return [q_log, publish_alert_log(spark, log.path, log_rows.schema, topic_sink, f"{base}/topic", prefix, trigger)]


def publish_alert_log(spark: SparkSession, path: str, schema: StructType, sink, checkpoint: str,
                      prefix: str = "campus", trigger: str = "30 seconds") -> StreamingQuery:
    """Publish every row once that is added to a table of window alerts."""
    alerts = spark.readStream.schema(schema).parquet(path)
    messages = S.window_alert_message_stream(alerts, prefix, with_fields=isinstance(sink, TableSink))
    return S.start(messages, sink, checkpoint, trigger)


def start_reading_alerts(spark: SparkSession, messages: DataFrame, rules_path: str | None, sink,
                         prefix: str = "campus", checkpoint: str | None = None, trigger: str = "30 seconds",
                         temp_threshold: float = 40.0, hum_low: float = 20.0, hum_high: float = 80.0,
                         require_both_bounds: bool = True) -> StreamingQuery:
    """Per-reading alerts routed to the temperature and humidity alert topics.

    Rules load leniently when the query starts, falling back to the manual
    rule when none load (also when the sheet is missing).
    """
    ensure_utc(spark)
    sheet = read_rule_sheet(spark, rules_path, missing_ok=True)
    rules = rules_fallback(rules_scan_lenient(sheet), temp_threshold, hum_low, hum_high)
    alerts = S.reading_alert_stream(messages, rules, prefix, require_both_bounds)
    with_fields = isinstance(sink, TableSink)
    return S.start(S.reading_alert_message_stream(alerts, with_fields), sink,
                   checkpoint or default_checkpoint(spark, "reading-alerts", prefix), trigger)


def start_unpublished_alerts(spark: SparkSession, readings: DataFrame, alerts: DataFrame, rules: DataFrame, sink,
                             checkpoint: str | None = None, trigger: str = "30 seconds", **times) -> StreamingQuery:
    """Watch the alerting of all sites: breaches for which no alert message arrives in time.

    The busier of the two streams sets the time, so breaches are also reported when
    no alert arrives at all.  Both streams must therefore be read up to the same
    time: don't limit the size of micro-batches.
    """
    ensure_utc(spark)
    policy = spark.conf.get(WATERMARK_POLICY)
    spark.conf.set(WATERMARK_POLICY, "max")  # the query keeps the setting it starts with
    try:
        return S.start(S.unpublished_alert_stream(readings, alerts, rules, **times), sink,
                       checkpoint or default_checkpoint(spark, "unpublished-alerts", "all-sites"), trigger)
    finally:
        spark.conf.set(WATERMARK_POLICY, policy)


def start_alert_archive(spark: SparkSession, messages: DataFrame, archive: TableSink, prefix: str = "campus",
                        checkpoint: str | None = None, trigger: str = "30 seconds") -> StreamingQuery:
    """Every message of the site's three alert topics, archived by topic, exactly once."""
    rows = on_topics(messages, alert_topics(prefix)).select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival"),
        display_text(F.col("value")).alias("payload"))
    return S.start(rows, TableSink(archive.path, ("topic",)),
                   checkpoint or default_checkpoint(spark, "alert-archive", prefix), trigger)


def start_monitor(spark: SparkSession, messages: DataFrame, out: str, prefix: str = "campus", n: int = 15,
                  checkpoint: str | None = None, trigger: str = "30 seconds") -> list[StreamingQuery]:
    """Running monitor of a site: feed counts, distinct sensors and latest-N views.

    ``out`` receives two tables: ``sensors`` (each sensor once) and ``latest``
    (versioned latest-N rows with the feed's message count).  Read them with
    ``jobs.latest_view``, ``jobs.snapshot_view`` and ``jobs.status_view``.
    """
    ensure_utc(spark)
    base = checkpoint or default_checkpoint(spark, "monitor", prefix)
    q_sensors = S.start(S.new_sensor_stream(messages, prefix), TableSink(f"{out}/sensors", ()),
                        f"{base}/sensors", trigger)
    q_latest = S.start(S.latest_per_feed_stream(messages, prefix, n), TableSink(f"{out}/latest", ()),
                       f"{base}/latest", trigger)
    return [q_sensors, q_latest]
