"""Decoding of message payloads into typed rows.

Readings, reading alerts and window alerts are JSON objects; see
``functions.json_fields`` for the strict rules.  Each decoder keeps the
message coordinates (partition, offset, arrival time) so that decoded rows can
be traced back to the log, and flags corrupt payloads for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.formats import parse_event_time
from thermowatch.functions.json_fields import INT, NUMBER, STRING, ObjectOf, display_text, fence, with_json_fields
from thermowatch.sources.messages import feed_topics, on_topics, readings_topic

READING_FIELDS = {"sensor_id": INT, "ts": STRING, "temperature": NUMBER, "humidity": NUMBER}
READING_ALERT_FIELDS = {"sensor_id": INT, "ts": STRING, "metric": STRING, "value": NUMBER,
                        "threshold": STRING, "code": STRING, "message": STRING}
WINDOW_ALERT_FIELDS = {"window": ObjectOf(("start", "end")), "t_avg": NUMBER, "h_avg": NUMBER,
                       "code": STRING, "message": STRING, "timestamp": STRING}

READING_COLUMNS = ["partition", "offset", "arrival", "sensor_id", "ts", "temperature",
                   "humidity", "event_time", "corrupt"]
READING_ALERT_COLUMNS = ["topic", "partition", "offset", "arrival", "sensor_id", "ts", "metric",
                         "value", "threshold", "code", "message", "corrupt"]
WINDOW_ALERT_COLUMNS = ["topic", "partition", "offset", "arrival", "window_start", "window_end",
                        "t_avg", "h_avg", "code", "message", "emitted", "corrupt"]


def decode_reading_payloads(messages: DataFrame, keep_value: bool = False,
                            keep_topic: bool = False) -> DataFrame:
    """Decode reading payloads of any message rows (no topic filter).

    ``keep_value`` adds the raw ``value`` and ``not_object``, true if it is no JSON object.
    """
    d = with_json_fields(messages, "value", READING_FIELDS, out_prefix="p_", not_object="not_object" if keep_value else None)
    cols = (["topic"] if keep_topic else []) + [
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("arrival"),
        F.col("p_sensor_id").alias("sensor_id"), F.col("p_ts").alias("ts"),
        F.col("p_temperature").alias("temperature"), F.col("p_humidity").alias("humidity"),
        parse_event_time(F.col("p_ts")).alias("event_time"), F.col("corrupt")]
    if keep_value:
        cols += ["value", "not_object"]
    return fence(d.select(*cols), ["sensor_id", "ts", "temperature", "humidity", "event_time", "corrupt"])


def decode_readings(messages: DataFrame, prefix: str = "campus", keep_value: bool = False) -> DataFrame:
    """Typed readings of one site's readings topic, one row per message.

    Repeats and tombstones stay (a tombstone decodes to nulls, not corrupt).
    ``event_time`` is the UTC instant of ``ts``, null when ``ts`` does not
    follow the wire format; ``arrival`` is the broker timestamp.
    """
    return decode_reading_payloads(on_topics(messages, [readings_topic(prefix)]), keep_value, keep_topic=keep_value)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Corrupt messages: their text to inspect, their topic and exact bytes to replay.

    ``decoded`` must have been decoded with ``keep_value=True``.
    """
    return (decoded.where(F.col("corrupt"))
            .select("topic", "partition", "offset", "arrival", "value", display_text(F.col("value")).alias("raw_text")))


def decode_reading_alert_payloads(messages: DataFrame) -> DataFrame:
    d = with_json_fields(messages, "value", READING_ALERT_FIELDS, out_prefix="p_")
    return d.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival"),
        *[F.col(f"p_{n}").alias(n) for n in READING_ALERT_FIELDS], "corrupt")


def decode_reading_alerts(messages: DataFrame, prefix: str = "campus") -> DataFrame:
    """Reading alerts of a site's temperature and humidity alert topics.

    ``metric`` comes from the payload, not the topic, so alerts published on
    the other metric's topic keep their own metric.
    """
    topics = feed_topics(prefix)
    return decode_reading_alert_payloads(on_topics(messages, [topics["temp_alerts"], topics["hum_alerts"]]))


def decode_window_alert_payloads(messages: DataFrame) -> DataFrame:
    d = with_json_fields(messages, "value", WINDOW_ALERT_FIELDS, out_prefix="p_")
    return d.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrival"),
        F.col("p_window").getField("start").alias("window_start"),
        F.col("p_window").getField("end").alias("window_end"),
        F.col("p_t_avg").alias("t_avg"), F.col("p_h_avg").alias("h_avg"),
        F.col("p_code").alias("code"), F.col("p_message").alias("message"),
        F.col("p_timestamp").alias("emitted"), "corrupt")


def decode_window_alerts(messages: DataFrame, prefix: str = "campus") -> DataFrame:
    """Window alerts of a site's alerts topic; window bounds stay text."""
    return decode_window_alert_payloads(on_topics(messages, [feed_topics(prefix)["spark_alerts"]]))


def event_times(readings: DataFrame) -> DataFrame:
    """Coordinates, ``ts`` and parsed ``event_time`` of decoded readings."""
    return readings.select("partition", "offset", "ts", "event_time")
