"""Structured Streaming jobs over live topics.

Each job builds a streaming DataFrame from a message stream (Kafka or landed
files, see ``sources.messages``) with the same operators as the batch jobs,
and :func:`start` runs it against a sink with a checkpoint, so a stopped job
resumes its offsets and open windows exactly where it left off.

* window alerts: watermarked sliding averages in append mode -- each window is
  emitted once, when the watermark passes its end -- joined to the static
  rules;
* reading alerts: stateless, so late readings and readings with a bad ``ts``
  still alert;
* feed counts: a running aggregate in complete mode;
* distinct sensors: de-duplication on ``sensor_id`` with no expiry, appending
  each sensor once;
* latest per feed: ``applyInPandasWithState`` keeps at most N messages per
  feed and appends a new version of a feed's view after each batch.
"""

from __future__ import annotations

import json
from base64 import b64decode, b64encode
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from thermowatch.functions.json_fields import display_text
from thermowatch.operators import alerts as A
from thermowatch.operators.decode import decode_reading_alert_payloads, decode_reading_payloads, decode_readings
from thermowatch.operators.encode import reading_alert_payload, window_alert_payload
from thermowatch.operators.monitor import FEEDS, classify_feed, format_snapshot
from thermowatch.operators.unpublished import reading_breaches, unpublished
from thermowatch.operators.windows import exact_mean
from thermowatch.sources.messages import READINGS_SUFFIX, site_prefix
from thermowatch.sources.sinks import KafkaSink, TableSink

AVAILABLE_NOW = "available_now"


@dataclass(frozen=True)
class MemorySink:
    """In-memory table for small running results (a handful of rows)."""

    name: str


def start(df: DataFrame, sink, checkpoint: str, trigger: str = "30 seconds",
          output_mode: str = "append", query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` on ``sink`` with one checkpoint location per query.

    ``trigger`` is a processing-time interval, or ``available_now`` to process
    what has arrived and stop.  Sink errors fail the micro-batch.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == AVAILABLE_NOW else w.trigger(processingTime=trigger)
    if query_name:
        w = w.queryName(query_name)
    if isinstance(sink, KafkaSink):
        return w.format("kafka").options(**sink.options()).start()
    if isinstance(sink, MemorySink):
        return w.format("memory").queryName(sink.name).start()
    if isinstance(sink, TableSink):
        if sink.partition_by:
            w = w.partitionBy(*sink.partition_by)
        return w.format("parquet").option("path", sink.path).start()
    raise TypeError(f"unsupported sink {sink!r}")


# --- window alerts ----------------------------------------------------------

def window_average_stream(messages: DataFrame, prefix: str = "campus", length: str = "60 seconds",
                          slide: str = "30 seconds", delay: str = "10 seconds") -> DataFrame:
    """Watermarked sliding means; append mode emits each window once."""
    readings = decode_readings(messages, prefix).where(F.col("event_time").isNotNull())
    agg = (readings.withWatermark("event_time", delay)
           .groupBy(F.window("event_time", length, slide).alias("w"))
           .agg(exact_mean(F.col("temperature")).alias("t_avg"), exact_mean(F.col("humidity")).alias("h_avg")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "t_avg", "h_avg")


def window_alert_stream(messages: DataFrame, rules: DataFrame, prefix: str = "campus",
                        match: str = "outside", **window) -> DataFrame:
    """Window alert rows of closed windows (stream-static join with the rules)."""
    return A.window_rule_join(window_average_stream(messages, prefix, **window), rules, match)


def site_window_alert_stream(messages: DataFrame, rules: DataFrame, length: str = "60 seconds",
                             slide: str = "30 seconds", delay: str = "10 seconds") -> DataFrame:
    """Window alerts of every site on the stream, each site windowed separately.

    ``messages`` may carry every site's readings topic (for example a Kafka
    subscription by pattern); the site prefix is taken from the topic name and
    becomes a grouping key, and alerts go to the site's own alerts topic.
    """
    msgs = messages.where(F.col("topic").endswith(READINGS_SUFFIX))
    readings = (decode_reading_payloads(msgs, keep_topic=True)
                .withColumn("prefix", site_prefix(F.col("topic"))).where(F.col("event_time").isNotNull()))
    agg = (readings.withWatermark("event_time", delay)
           .groupBy("prefix", F.window("event_time", length, slide).alias("w"))
           .agg(exact_mean(F.col("temperature")).alias("t_avg"), exact_mean(F.col("humidity")).alias("h_avg")))
    avgs = agg.select("prefix", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "t_avg", "h_avg")
    alerts = A.window_rule_join(avgs, rules, "outside", keys=("prefix",))
    return alerts.select(F.concat(F.col("prefix"), F.lit("_alerts")).alias("topic"),
                         window_alert_payload().alias("value"))


def window_alert_message_stream(alerts: DataFrame, prefix: str = "campus", with_fields: bool = False) -> DataFrame:
    """Alert rows as messages of ``{prefix}_alerts``, stamped per micro-batch.

    ``with_fields`` keeps the alert columns beside each message, for a table.
    """
    return alerts.select(F.lit(f"{prefix}_alerts").alias("topic"), window_alert_payload().alias("value"),
                         *(A.WINDOW_ALERT_COLUMNS if with_fields else []))


# --- reading alerts ---------------------------------------------------------

def reading_alert_stream(messages: DataFrame, rules: DataFrame, prefix: str = "campus",
                         require_both_bounds: bool = True) -> DataFrame:
    """Per-reading alert rows, routed by metric; stateless, no watermark."""
    return A.reading_rule_join(decode_readings(messages, prefix), rules, prefix, require_both_bounds)


def reading_alert_message_stream(alerts: DataFrame, with_fields: bool = False) -> DataFrame:
    """Alert rows as (topic, value) messages.

    ``with_fields`` keeps the alert columns beside the JSON (named
    ``payload``) for an offline table that is queried by column.
    """
    if with_fields:
        return alerts.select(*A.READING_ALERT_COLUMNS, reading_alert_payload().alias("payload"))
    return alerts.select("topic", reading_alert_payload().alias("value"))


def unpublished_alert_stream(readings: DataFrame, alerts: DataFrame, rules: DataFrame, within: str = "5 minutes",
                             delay: str = "5 minutes") -> DataFrame:
    """Breaches of every site that no published alert follows ``within`` their reading's arrival, once each.

    ``readings`` and ``alerts`` are message streams of all sites.  A breach is
    reported once arrivals have passed the end of its time by ``delay``, which is
    how far apart the topics' partitions may be read.
    """
    topic = F.col("topic")
    decoded = decode_reading_payloads(readings.where(topic.endswith(READINGS_SUFFIX)), keep_topic=True).withColumn(
        "prefix", site_prefix(topic)).withWatermark("arrival", delay)
    published = decode_reading_alert_payloads(alerts.where(
        topic.endswith("_temperature_alerts") | topic.endswith("_humidity_alerts"))).withWatermark("arrival", delay)
    return unpublished(reading_breaches(decoded, rules), published, within, delay)


# --- monitoring -------------------------------------------------------------

def feed_count_stream(messages: DataFrame, prefix: str = "campus") -> DataFrame:
    """Running message count per feed (complete or update mode)."""
    return classify_feed(messages, prefix).groupBy("feed").agg(F.count(F.lit(1)).alias("messages"))


def _distinct_in_partition():
    # Built by a factory so the function ships to Python workers by value.
    def distinct(batches):
        seen: set = set()
        for pdf in batches:
            ids = pdf["sensor_id"].drop_duplicates()
            new = ids[~ids.isin(seen)]
            seen.update(new.tolist())
            if len(new):
                yield new.to_frame()

    return distinct


def new_sensor_stream(messages: DataFrame, prefix: str = "campus") -> DataFrame:
    """Each decodable sensor id once, when first seen; ids never expire.

    Ids are first de-duplicated inside each input partition, so a chatty
    sensor contributes at most one row per partition and micro-batch to the
    shuffle that feeds the de-duplication state.
    """
    readings = decode_readings(messages, prefix).where(F.col("sensor_id").isNotNull())
    local = readings.select("sensor_id").mapInPandas(_distinct_in_partition(), "sensor_id int")
    return local.dropDuplicates(["sensor_id"])


_MESSAGE = ["topic", "partition", "offset", "arrival", "value"]
_MESSAGE_SCHEMA = "topic string, partition int, offset long, arrival timestamp, value binary"
LATEST_SCHEMA = f"feed string, version long, messages long, rank int, {_MESSAGE_SCHEMA}"
_STATE_SCHEMA = "version long, messages long, rows string"
_ORDER = ["arrival", "partition", "offset"]


def _to_state(top: pd.DataFrame) -> str:
    """Messages as JSON text, with exact times and bytes."""
    micros = top["arrival"].astype("datetime64[us, UTC]").astype("int64")
    values = [None if v is None else b64encode(v).decode() for v in top["value"]]
    return json.dumps([top["topic"].tolist(), top["partition"].tolist(), top["offset"].tolist(), micros.tolist(), values])


def _from_state(rows: str) -> pd.DataFrame:
    old = pd.DataFrame(dict(zip(_MESSAGE, json.loads(rows))), columns=_MESSAGE)
    old["arrival"] = pd.to_datetime(old["arrival"], unit="us", utc=True)
    old["value"] = pd.Series([None if v is None else b64decode(v) for v in old["value"]], dtype=object)
    return old


def _latest_updater(n: int):
    def update(key, batches, state):
        new = pd.concat(list(batches), ignore_index=True)
        new["arrival"] = pd.to_datetime(new["arrival"], utc=True)
        version, messages, rows = state.get if state.exists else (0, 0, None)
        version, messages = version + 1, messages + int(new["messages"].sum())
        known = [new[_MESSAGE]] if rows is None else [_from_state(rows), new[_MESSAGE]]
        top = (pd.concat(known, ignore_index=True).sort_values(_ORDER, ascending=False, kind="mergesort")
               .head(n).reset_index(drop=True))
        state.update((version, messages, _to_state(top)))
        out = top.assign(feed=key[0], version=version, messages=messages, rank=range(1, len(top) + 1))
        yield out[["feed", "version", "messages", "rank", *_MESSAGE]]

    return update


def _top_n_in_partition(n: int):
    def top(batches):
        keep, seen = None, Counter()
        for pdf in batches:
            seen.update(pdf["feed"])
            keep = pdf if keep is None else pd.concat([keep, pdf], ignore_index=True)
            keep = (keep.sort_values(_ORDER, ascending=False, kind="mergesort")
                    .groupby("feed", sort=False, group_keys=False).head(n))
        if keep is not None and len(keep):
            first = ~keep["feed"].duplicated()  # carries the feed's count
            yield keep.assign(messages=keep["feed"].map(seen).where(first, 0).astype("int64"))

    return top


def latest_per_feed_stream(messages: DataFrame, prefix: str = "campus", n: int = 15) -> DataFrame:
    """Versioned latest-N view and message count per feed, with bounded state.

    After each micro-batch that brings messages of a feed, the feed's view is
    re-emitted with the next version and the number of ``messages`` so far;
    readers keep the highest version per feed.  Each input partition first
    keeps only its newest ``n`` messages per feed, so the busiest feed sends at
    most ``n`` rows per partition to the stateful step, and state holds at most
    ``n`` rows per feed however long the stream runs.
    """
    classified = classify_feed(messages, prefix).select(
        "feed", "topic", "partition", "offset", F.col("timestamp").alias("arrival"), "value")
    local = classified.mapInPandas(_top_n_in_partition(n), f"feed string, {_MESSAGE_SCHEMA}, messages long")
    return local.groupBy("feed").applyInPandasWithState(
        _latest_updater(n), LATEST_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def newest_version(versions: DataFrame) -> DataFrame:
    """Rows of each feed's newest view."""
    top = versions.groupBy("feed").agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(top), on=["feed", "version"])  # at most one row per feed


def latest_view(versions: DataFrame) -> DataFrame:
    """Current latest-N view from the versioned rows a stream appended."""
    return newest_version(versions).select("feed", "rank", "topic", "partition", "offset", "arrival",
                                           display_text(F.col("value")).alias("payload"))


def snapshot_view(versions: DataFrame) -> DataFrame:
    """The monitoring snapshot (decoded, flagged, formatted) of the current latest-N view."""
    return format_snapshot(newest_version(versions).withColumn("payload", display_text(F.col("value"))))


def status_view(versions: DataFrame, sensors: DataFrame) -> DataFrame:
    """Status row of a running monitor: messages of each feed so far, and distinct sensors."""
    counts = versions.agg(*[F.coalesce(F.max(F.when(F.col("feed") == f, F.col("messages"))), F.lit(0)).alias(f)
                            for f in FEEDS])
    return counts.join(sensors.agg(F.count_distinct("sensor_id").alias("sensors")))
