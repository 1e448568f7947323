"""Data-quality reports over the readings log.

Sensors and the landing pipeline both misbehave: firmware sends malformed
payloads, clocks drift, batches are landed twice and producers retry.  These
reports measure that per sensor and per hour so that a failing device or a
misbehaving loader can be found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sensor_data_quality(readings: DataFrame) -> DataFrame:
    """Per (site, sensor, UTC day of arrival): messages and how many were flawed.

    ``readings`` are decoded readings with ``prefix``, ``tombstone`` and ``not_object``.  A message counts as a
    tombstone when its value is null; ``bad_ts`` counts present ``ts`` text
    that is not a wire timestamp; ``no_temperature`` / ``no_humidity`` count
    messages that are JSON objects without a usable number for it.  Messages without a sensor id
    form the ``sensor_id`` null row of their site and day.
    """
    day = F.to_date(F.col("arrival"))
    readable = ~F.col("tombstone") & ~F.col("not_object")
    return (readings.groupBy("prefix", "sensor_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("tombstone")).alias("tombstones"),
                 F.count_if(F.col("corrupt")).alias("corrupt"),
                 F.count_if(F.col("ts").isNotNull() & F.col("event_time").isNull()).alias("bad_ts"),
                 F.count_if(readable & F.col("temperature").isNull()).alias("no_temperature"),
                 F.count_if(readable & F.col("humidity").isNull()).alias("no_humidity")))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Per (topic, UTC hour of arrival): rows, exact repeats and redeliveries.

    ``repeated_rows`` counts rows beyond the first of each (topic, partition,
    offset) -- a landing batch written twice.  ``redelivered`` counts messages
    whose payload already appeared at an earlier position (arrival, partition,
    offset) of the same topic -- producer retries.

    Only a digest of each payload (two independent hashes and the length)
    crosses the shuffles.  Positions are first reduced per (topic, digest,
    hour), and the earliest position of each payload is found from those
    cells, so one payload repeated across a large share of the log still
    yields at most one row per hour rather than one hot join key.
    """
    hour = F.date_trunc("hour", F.col("timestamp"))
    digest = F.when(F.col("value").isNotNull(),
                    F.struct(F.xxhash64("value").alias("h1"), F.hash("value").alias("h2"),
                             F.length("value").alias("n")))
    positions = (messages.select("topic", "partition", "offset", "timestamp", digest.alias("digest"))
                 .groupBy("topic", "partition", "offset")
                 .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("timestamp"),
                      F.first("digest").alias("digest")))
    pos = F.struct("timestamp", "partition", "offset")
    cells = (positions.groupBy("topic", "digest", hour.alias("hour"))
             .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("positions"),
                  F.min(pos).alias("cell_first")))
    firsts = (cells.where(F.col("digest").isNotNull()).groupBy("topic", "digest")
              .agg(F.min("cell_first").alias("first")))
    joined = cells.join(firsts, on=["topic", "digest"], how="left")
    again = F.when(F.col("first").isNull(), F.lit(0)).otherwise(
        F.col("positions") - F.when(F.col("cell_first") == F.col("first"), 1).otherwise(0))
    return (joined.groupBy("topic", "hour")
            .agg(F.sum("rows").alias("rows"), (F.sum("rows") - F.sum("positions")).alias("repeated_rows"),
                 F.sum(again).cast("long").alias("redelivered")))


def alert_delay(merged_alerts: DataFrame) -> DataFrame:
    """Per (alert topic, UTC hour of arrival): how long alerts took to arrive.

    The delay of a window alert runs from its window's end, of a reading alert
    from its reading's time, to the alert message's arrival.  Alerts whose
    reference time does not parse are left out.  ``p50_s`` and ``p95_s`` are
    approximate percentiles (mergeable sketches, bounded memory per group).
    """
    ref = F.coalesce(F.try_to_timestamp(F.col("window_end"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
                     F.col("reading_time"))
    delay_s = (F.unix_micros(F.col("arrival")) - F.unix_micros(ref)) / 1_000_000
    timed = merged_alerts.withColumn("delay_s", delay_s).where(F.col("delay_s").isNotNull())
    return (timed.groupBy("topic", F.date_trunc("hour", F.col("arrival")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.avg("delay_s").alias("mean_s"),
                 F.percentile_approx("delay_s", 0.5).alias("p50_s"),
                 F.percentile_approx("delay_s", 0.95).alias("p95_s"), F.max("delay_s").alias("max_s")))
