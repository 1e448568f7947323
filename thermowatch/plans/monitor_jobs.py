"""Monitoring and message-log jobs over a site's four topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.json_fields import display_text
from thermowatch.operators import monitor as M
from thermowatch.operators.decode import (READING_COLUMNS, decode_reading_alerts, decode_readings,
                                          decode_window_alerts, event_times, quarantine)
from thermowatch.operators.encode import reading_messages
from thermowatch.plans.alert_jobs import all_site_readings, site_readings
from thermowatch.plans.tables import alert_messages, sensor_messages
from thermowatch.sources.messages import alert_topics, feed_topics, multi_topic_source, on_topics
from thermowatch.sources.messages import topic_source as _topic_source
from thermowatch.sources.sinks import overwrite_partitions, write_messages

MERGED_ALERT_COLUMNS = ["topic", "partition", "offset", "arrival", "sensor_id", "ts", "metric", "value",
                        "threshold", "window_start", "window_end", "t_avg", "h_avg", "code", "message",
                        "emitted", "corrupt"]


def site_messages(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """All messages of the site's four topics from both message tables."""
    return multi_topic_source([sensor_messages(spark, folder), alert_messages(spark, folder)],
                              list(feed_topics(prefix).values()))


def classified(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return M.classify_feed(site_messages(spark, folder, prefix), prefix)


def readings_topic_messages(spark: SparkSession, folder: str, prefix: str = "campus",
                            start: str = "earliest") -> DataFrame:
    return _topic_source(sensor_messages(spark, folder), prefix, start)


def site_topic_messages(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    return multi_topic_source([sensor_messages(spark, folder), alert_messages(spark, folder)],
                              topics or list(feed_topics("campus").values()))


def typed_readings(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return site_readings(spark, folder, prefix).select(*READING_COLUMNS)


def run_decode_readings(spark: SparkSession, folder: str, readings_path: str, quarantine_path: str,
                        prefix: str = "campus") -> None:
    """Write the typed readings table and quarantine corrupt messages with their text.

    Messages are decoded once: the typed table carries the bytes of corrupt
    rows only, and the quarantine is then cut from the written table, whose
    ``corrupt`` filter and column selection reach the Parquet scan.
    """
    decoded = decode_readings(sensor_messages(spark, folder), prefix, keep_value=True)
    typed = decoded.select("topic", *READING_COLUMNS, F.when(F.col("corrupt"), F.col("value")).alias("value"))
    typed.write.mode("overwrite").parquet(readings_path)
    written = spark.read.parquet(readings_path)
    quarantine(written).write.mode("overwrite").parquet(quarantine_path)


def monitor_views(spark: SparkSession, folder: str, prefix: str = "campus", n: int = 15):
    """The monitoring snapshot and, alongside it, the status row."""
    return monitor_snapshot(spark, folder, prefix, n), status_summary(spark, folder, prefix)


def reading_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return event_times(site_readings(spark, folder))


def reading_alert_rows(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return decode_reading_alerts(alert_messages(spark, folder), prefix)


def window_alert_rows(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return decode_window_alerts(alert_messages(spark, folder), prefix)


def merged_alert_feed(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Reading and window alerts of the three alert topics in one feed, read in one scan."""
    msgs = on_topics(alert_messages(spark, folder), alert_topics(prefix))
    decoded = M.decode_feeds(M.classify_feed(msgs, prefix).where(F.col("feed") != F.lit("raw")))
    return decoded.select(*MERGED_ALERT_COLUMNS)


def alert_counts_by_code(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """How often each code was published on each alert topic (valid payloads only)."""
    msgs = on_topics(alert_messages(spark, folder), alert_topics(prefix)).where(F.col("value").isNotNull())
    decoded = M.decode_feeds(M.classify_feed(msgs, prefix))
    return (decoded.where(~F.col("corrupt")).groupBy("topic", "code")
            .agg(F.count(F.lit(1)).alias("alerts")))


def feed_classes(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return classified(spark, folder, prefix).select("topic", "partition", "offset", "feed")


def comfort(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return M.comfort_flags(site_readings(spark, folder, prefix))


def report(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return M.report_columns(M.decode_feeds(classified(spark, folder, prefix)))


def feed_counts(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return M.feed_counts(classified(spark, folder, prefix))


def distinct_sensors(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return M.distinct_sensors(site_readings(spark, folder, prefix))


def status_summary(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return M.status_summary(classified(spark, folder, prefix))


def latest_per_feed(spark: SparkSession, folder: str, prefix: str = "campus", n: int = 15) -> DataFrame:
    return M.latest_per_feed(classified(spark, folder, prefix), n).drop("value")


def monitor_snapshot(spark: SparkSession, folder: str, prefix: str = "campus", n: int = 15) -> DataFrame:
    return M.monitor_snapshot(classified(spark, folder, prefix), n)


def approx_distinct_sensors(spark: SparkSession, folder: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct sensors per site and hour from mergeable sketches.

    Each task builds one HLL sketch per (site, hour); only sketches cross the
    shuffle, so memory per group stays bounded (at most 2^lg_config_k
    registers, 4 KB by default, for a standard error near 1.6 %) however many
    sensors report.  Small sets are counted exactly by the sketch's list mode.
    """
    readings = all_site_readings(spark, folder).where(
        F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    hourly = readings.groupBy("prefix", F.date_trunc("hour", F.col("event_time")).alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", lg_config_k)).alias("sensors"))
    return hourly.select("prefix", "hour", F.col("sensors").cast("long").alias("sensors"))


def published_readings(spark: SparkSession, folder: str, prefix: str = "campus",
                       target_prefix: str = "replay") -> DataFrame:
    return reading_messages(site_readings(spark, folder, prefix), target_prefix)


def run_publish_readings(spark: SparkSession, folder: str, sink, prefix: str = "campus",
                         target_prefix: str = "replay") -> None:
    write_messages(published_readings(spark, folder, prefix, target_prefix), sink)


def run_alert_archive(spark: SparkSession, folder: str, archive_path: str, prefix: str = "campus") -> DataFrame:
    """Add the alert messages landed in a folder to the site's archive, partitioned by topic.

    Rows are also partitioned by the folder they came from (a digest of its
    path), and only those partitions are replaced: a rerun leaves the archive
    unchanged, and other folders' messages stay.
    """
    rows = on_topics(alert_messages(spark, folder), alert_topics(prefix)).select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival"),
        display_text(F.col("value")).alias("payload"), F.md5(F.lit(folder.rstrip("/"))).alias("landed"))
    overwrite_partitions(rows, archive_path, ("topic", "landed"))
    return spark.read.parquet(archive_path).select("topic", "partition", "offset", "arrival", "payload")


def quarantined_readings(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Corrupt readings messages with their topic, bytes and text, for inspection and replay."""
    return quarantine(decode_readings(sensor_messages(spark, folder), prefix, keep_value=True))


def sensor_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, sensor and day: tombstones, corrupt payloads, bad timestamps, missing metrics."""
    from thermowatch.operators.quality import sensor_data_quality as report
    readings = all_site_readings(spark, folder, keep_value=True)
    return report(readings.withColumn("tombstone", F.col("value").isNull()).drop("value"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per readings topic and hour: rows landed twice and payloads delivered again."""
    from thermowatch.operators.quality import duplicate_deliveries as report
    return report(sensor_messages(spark, folder))


def alert_delay(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Per alert topic and hour: delay from window end or reading time to the alert's arrival."""
    from thermowatch.functions.formats import parse_event_time
    from thermowatch.operators.quality import alert_delay as report
    merged = merged_alert_feed(spark, folder, prefix).where(~F.col("corrupt"))
    return report(merged.withColumn("reading_time", parse_event_time(F.col("ts"))))
