"""Alert jobs: window alerts, per-reading alerts and their sinks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators import alerts as A
from thermowatch.operators import analysis
from thermowatch.operators.decode import decode_reading_payloads, decode_readings, decode_window_alert_payloads
from thermowatch.operators.encode import (encode_reading_alerts, encode_window_alerts, reading_alert_messages,
                                          window_alert_messages, window_alert_payload)
from thermowatch.operators.windows import sliding_averages
from thermowatch.plans.tables import alert_messages, rule_sheet, sensor_messages, sensor_parts
from thermowatch.sources.messages import READINGS_SUFFIX, site_prefix
from thermowatch.sources.rules import (SHEET_SCHEMA, fallback_rule, lenient_counts, report_rejected, rules_scan,
                                       rules_scan_lenient)
from thermowatch.sources.sinks import write_messages

log = logging.getLogger(__name__)


# --- building blocks --------------------------------------------------------

def site_readings(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return decode_readings(sensor_messages(spark, folder), prefix)


def window_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules_scan(rule_sheet(spark, folder))


def reading_rules(spark: SparkSession, folder: str | None, temp_threshold: float = 40.0,
                  hum_low: float = 20.0, hum_high: float = 80.0) -> DataFrame:
    """Lenient rules with the manual fallback; skipped sheet rows are reported.

    One small job counts accepted and skipped rows, which decides the
    fallback and the broadcast of the rules; skipped rows are then logged.
    """
    if folder is None:
        sheet = spark.createDataFrame([], SHEET_SCHEMA)
    else:
        sheet = rule_sheet(spark, folder, missing_ok=True)
    accepted, skipped = lenient_counts(sheet)
    if skipped:
        report_rejected(sheet)
    if not accepted:
        log.warning("no alert rule loaded; using the manual threshold rule")
        return F.broadcast(fallback_rule(spark, temp_threshold, hum_low, hum_high))
    rules = rules_scan_lenient(sheet)
    return F.broadcast(rules) if accepted <= A.MAX_BROADCAST_RULES else rules


# --- window path ------------------------------------------------------------

def averages(spark: SparkSession, folder: str, prefix: str = "campus", length="60 seconds",
             slide="30 seconds") -> DataFrame:
    """Fleet-wide sliding means of one site."""
    return sliding_averages(site_readings(spark, folder, prefix), length, slide)


def window_alerts(spark: SparkSession, folder: str, prefix: str = "campus", match: str = "outside",
                  length="60 seconds", slide="30 seconds") -> DataFrame:
    """Which sliding windows of fleet-wide averages break which rules."""
    return A.window_rule_join(averages(spark, folder, prefix, length, slide), window_rules(spark, folder), match)


def window_alerts_inside(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts with the inside polarity (an average within a rule's band)."""
    return window_alerts(spark, folder, match="inside")


def hourly_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts over 1-hour windows sliding by 30 minutes."""
    return window_alerts(spark, folder, length="1 hour", slide="30 minutes")


def band_outside_table(spark: SparkSession, folder: str) -> DataFrame:
    return A.band_table(averages(spark, folder), window_rules(spark, folder), "outside")


def band_inside_table(spark: SparkSession, folder: str) -> DataFrame:
    return A.band_table(averages(spark, folder), window_rules(spark, folder), "inside")


def sensor_window_averages(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Sliding means per sensor; the busiest sensor's readings are dealt to many tasks by time."""
    readings = site_readings(spark, folder, prefix).where(F.col("sensor_id").isNotNull())
    return sliding_averages(readings, keys=("sensor_id",), parts=sensor_parts(spark, folder))


def sensor_window_alerts(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return A.window_rule_join(sensor_window_averages(spark, folder, prefix), window_rules(spark, folder),
                              "outside", keys=("sensor_id",))


def all_site_readings(spark: SparkSession, folder: str, keep_value: bool = False) -> DataFrame:
    """Decoded readings of every site's readings topic, with its ``prefix``."""
    msgs = sensor_messages(spark, folder).where(F.col("topic").endswith(READINGS_SUFFIX))
    decoded = decode_reading_payloads(msgs, keep_value=keep_value, keep_topic=True)
    return decoded.withColumn("prefix", site_prefix(F.col("topic"))).drop("topic")


def site_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding means of every site's readings."""
    return sliding_averages(all_site_readings(spark, folder), keys=("prefix",))


def site_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts of every site in one job; sites never share windows."""
    return A.window_rule_join(site_averages(spark, folder), window_rules(spark, folder), "outside", keys=("prefix",))


def alert_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Does the alert history match what the current rules find in the readings, window by window?"""
    topic = F.col("topic")
    messages = alert_messages(spark, folder).where(topic.endswith("_alerts") & ~topic.endswith("_temperature_alerts")
                                                   & ~topic.endswith("_humidity_alerts"))
    history = decode_window_alert_payloads(messages).withColumn("prefix", site_prefix(topic, "_alerts"))
    return analysis.alert_agreement(site_averages(spark, folder), window_rules(spark, folder), history)


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts of every site joined into incidents with start, end and extremes."""
    return analysis.alert_incidents(site_window_alerts(spark, folder))


def alert_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which alert tends to follow which within 10 minutes at a site."""
    return analysis.alert_sequences(alert_incidents(spark, folder))


def single_sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Window alerts that one sensor alone causes: check the sensor before the building."""
    return analysis.single_sensor_alerts(all_site_readings(spark, folder), window_rules(spark, folder),
                                         sensor_parts(spark, folder))


def rule_backtest(spark: SparkSession, folder: str, proposed: DataFrame) -> DataFrame:
    """Alerts each site would gain or lose on past readings under a proposed rule sheet."""
    topics = sensor_messages(spark, folder).where(F.col("topic").endswith(READINGS_SUFFIX)).select("topic").distinct()
    return analysis.rule_backtest(site_averages(spark, folder), topics.select(site_prefix(F.col("topic")).alias("prefix")),
                                  window_rules(spark, folder), proposed)


def sensor_outages(spark: SparkSession, folder: str, gap_hours: int = 6) -> DataFrame:
    """When each sensor fell silent and came back, and which are silent still."""
    latest = sensor_messages(spark, folder).agg(F.unix_micros(F.max("timestamp"))).first()[0]
    return analysis.sensor_outages(all_site_readings(spark, folder), latest, gap_hours)


def encoded_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return encode_window_alerts(window_alerts(spark, folder))


def window_alert_sink_messages(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return window_alert_messages(window_alerts(spark, folder, prefix), prefix)


def run_window_alerts(spark: SparkSession, folder: str, sink, prefix: str = "campus") -> DataFrame:
    """Compute window alerts and publish them to ``{prefix}_alerts``."""
    messages = window_alert_sink_messages(spark, folder, prefix)
    write_messages(messages, sink)
    return messages


def run_site_window_alerts(spark: SparkSession, folder: str, sink) -> None:
    """Publish every site's window alerts to its own alerts topic."""
    alerts = site_window_alerts(spark, folder)
    messages = alerts.select(F.concat(F.col("prefix"), F.lit("_alerts")).alias("topic"),
                             window_alert_payload().alias("value"))
    write_messages(messages, sink)


# --- reading path -----------------------------------------------------------

def reading_alerts(spark: SparkSession, folder: str, prefix: str = "campus",
                   require_both_bounds: bool = True) -> DataFrame:
    """Every reading checked against every rule per metric, routed by metric."""
    return A.reading_rule_join(site_readings(spark, folder, prefix), reading_rules(spark, folder), prefix,
                               require_both_bounds)


def reading_alerts_any_bound(spark: SparkSession, folder: str) -> DataFrame:
    return reading_alerts(spark, folder, require_both_bounds=False)


def reading_alerts_fallback(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    """Per-reading alerts with no rule sheet: the manual threshold rule alone."""
    return A.reading_rule_join(site_readings(spark, folder, prefix), reading_rules(spark, None), prefix)


def reading_breach_counts(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return A.reading_breach_counts(site_readings(spark, folder, prefix), reading_rules(spark, folder))


def encoded_reading_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return encode_reading_alerts(reading_alerts(spark, folder))


def routed_alert_messages(spark: SparkSession, folder: str, prefix: str = "campus") -> DataFrame:
    return reading_alert_messages(reading_alerts(spark, folder, prefix))


def run_reading_alerts(spark: SparkSession, folder: str, sink, prefix: str = "campus") -> DataFrame:
    """Compute per-reading alerts and publish each to its metric's topic."""
    messages = routed_alert_messages(spark, folder, prefix)
    write_messages(messages, sink)
    return messages

