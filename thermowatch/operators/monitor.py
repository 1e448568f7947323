"""Monitoring views over a site's four topics.

The views answer "what is flowing right now": message counts per feed, the
number of distinct sensors, the latest messages of each feed, comfort flags
and display-ready columns.  They read the message log directly, so they work
on landed tables and, through ``streaming.monitor``, on live topics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.functions.formats import display_ts, round2, window_label
from thermowatch.functions.json_fields import display_text, with_json_fields, with_json_shapes
from thermowatch.operators.decode import READING_ALERT_FIELDS, READING_FIELDS, WINDOW_ALERT_FIELDS
from thermowatch.sources.messages import FEED_SUFFIXES, feed_topics, on_topics

FEEDS = list(FEED_SUFFIXES)

# Fixed comfort limits of the monitoring view, independent of the rule sheet.
HOT_ABOVE = 40.0
DAMP_ABOVE = 80.0
DRY_BELOW = 20.0


def feed_of(topic: Column, prefix: str) -> Column:
    """Feed of a topic by its full name; null for topics of other sites."""
    expr = None
    for feed, name in feed_topics(prefix).items():
        expr = F.when(topic == F.lit(name), F.lit(feed)) if expr is None else expr.when(topic == F.lit(name), F.lit(feed))
    return expr


def classify_feed(messages: DataFrame, prefix: str = "campus") -> DataFrame:
    """Messages of the site's four topics with their ``feed``."""
    site = on_topics(messages, list(feed_topics(prefix).values()))
    return site.withColumn("feed", feed_of(F.col("topic"), prefix))


def feed_counts(classified: DataFrame) -> DataFrame:
    """Four rows, one per feed, zero for a feed without messages.

    One aggregate pass computes all four counts; ``stack`` turns them into
    rows, so no join against a list of feeds is needed.
    """
    counts = classified.agg(*[F.count_if(F.col("feed") == F.lit(f)).alias(f) for f in FEEDS])
    pairs = ", ".join(f"'{f}', `{f}`" for f in FEEDS)
    return counts.selectExpr(f"stack({len(FEEDS)}, {pairs}) as (feed, messages)")


def distinct_sensors(readings: DataFrame) -> DataFrame:
    """Exact count of distinct non-null sensor ids (one row)."""
    return readings.agg(F.count_distinct("sensor_id").alias("sensors"))


def status_summary(classified: DataFrame) -> DataFrame:
    """One row: the four feed counts and the distinct sensors of the readings feed.

    Sensor ids are decoded only for readings messages, in the same pass.
    """
    raw_only = classified.withColumn("value", F.when(F.col("feed") == F.lit("raw"), F.col("value")))
    decoded = with_json_fields(raw_only, "value", {"sensor_id": READING_FIELDS["sensor_id"]},
                               out_prefix="p_", corrupt="p_corrupt")
    return decoded.agg(*[F.count_if(F.col("feed") == F.lit(f)).alias(f) for f in FEEDS],
                       F.count_distinct("p_sensor_id").alias("sensors"))


def latest_per_feed(classified: DataFrame, n: int = 15) -> DataFrame:
    """The newest ``n`` messages of each feed by arrival, rank 1 newest.

    Ranked by arrival timestamp, partition and offset, all descending.  Spark
    plans the rank filter as a group limit that keeps only ``n`` rows per feed
    in each task before the shuffle, so the hot readings feed costs no more
    than a quiet one.
    """
    w = Window.partitionBy("feed").orderBy(F.col("timestamp").desc(), F.col("partition").desc(),
                                           F.col("offset").desc())
    ranked = classified.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("feed", F.col("rank").cast("int").alias("rank"), "topic", "partition", "offset",
                         F.col("timestamp").alias("arrival"), display_text(F.col("value")).alias("payload"),
                         "value")


def comfort_flags(readings: DataFrame) -> DataFrame:
    """Too hot (above 40) and too damp or dry (above 80, below 20); strict, null is false."""
    return readings.select(
        "partition", "offset", "sensor_id", "temperature", "humidity",
        F.coalesce(F.col("temperature") > F.lit(HOT_ABOVE), F.lit(False)).alias("temp_flag"),
        F.coalesce((F.col("humidity") > F.lit(DAMP_ABOVE)) | (F.col("humidity") < F.lit(DRY_BELOW)),
                   F.lit(False)).alias("hum_flag"))


# --- decoding all four feeds in one pass ----------------------------------

FEED_COLUMNS = ["sensor_id", "ts", "temperature", "humidity", "metric", "value", "threshold",
                "window_start", "window_end", "t_avg", "h_avg", "code", "message", "emitted"]


def decode_feeds(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message by its feed's payload shape, in one parse.

    The payload is parsed once against the union of all feeds' keys; each feed
    then validates only its own keys (see ``with_json_shapes``).  Fields a feed
    lacks are null.
    """
    base = classified.withColumnRenamed("value", "__value").withColumnRenamed("timestamp", "arrival")
    shapes = {"r": READING_FIELDS, "a": READING_ALERT_FIELDS, "w": WINDOW_ALERT_FIELDS}
    out = with_json_shapes(base, "__value", shapes)
    is_raw = F.col("feed") == F.lit("raw")
    is_alert = F.col("feed").isin("temp_alerts", "hum_alerts")
    is_window = F.col("feed") == F.lit("spark_alerts")

    def pick(col: str) -> Column:
        expr = None
        for cond, tag, spec in ((is_raw, "r", READING_FIELDS), (is_alert, "a", READING_ALERT_FIELDS),
                                (is_window, "w", WINDOW_ALERT_FIELDS)):
            name = col
            if col in ("window_start", "window_end"):
                if tag != "w":
                    continue
                src = F.col("w_window").getField("start" if col == "window_start" else "end")
            elif col == "emitted":
                if tag != "w":
                    continue
                src = F.col("w_timestamp")
            elif name in spec:
                src = F.col(f"{tag}_{name}")
            else:
                continue
            expr = F.when(cond, src) if expr is None else expr.when(cond, src)
        return expr.alias(col)

    corrupt = (F.when(is_raw, F.col("r_corrupt")).when(is_alert, F.col("a_corrupt"))
               .when(is_window, F.col("w_corrupt")))
    return out.select("feed", *keep, "topic", "partition", "offset", "arrival",
                      *[pick(c) for c in FEED_COLUMNS], corrupt.alias("corrupt"), "__value")


def report_columns(decoded: DataFrame) -> DataFrame:
    """Display projections: second-precision ``ts``, window label, two-decimal averages."""
    return decoded.select(
        "feed", "partition", "offset",
        display_ts(F.col("ts")).alias("ts_display"),
        window_label(F.col("window_start"), F.col("window_end")).alias("window_label"),
        round2(F.col("t_avg")).alias("t_avg_2"), round2(F.col("h_avg")).alias("h_avg_2"))


def monitor_snapshot(classified: DataFrame, n: int = 15) -> DataFrame:
    """Latest ``n`` messages per feed, decoded, flagged and formatted.

    Ranking runs on the raw messages; only the at most 4n survivors are
    decoded.
    """
    return format_snapshot(latest_per_feed(classified, n))


def format_snapshot(latest: DataFrame) -> DataFrame:
    """Decode, flag and format ranked latest messages (feed, rank, coordinates, value)."""
    keyed = latest.select("feed", "rank", "topic", "partition", "offset",
                          F.col("arrival").alias("timestamp"), "value")
    dec = decode_feeds(keyed, keep=("rank",))
    is_raw = F.col("feed") == F.lit("raw")
    return dec.select(
        "feed", "rank", "partition", "offset", "arrival", "sensor_id",
        display_ts(F.col("ts")).alias("ts_display"), "temperature", "humidity", "metric", "value",
        "threshold", "code", "message",
        window_label(F.col("window_start"), F.col("window_end")).alias("window_label"),
        round2(F.col("t_avg")).alias("t_avg"), round2(F.col("h_avg")).alias("h_avg"), "emitted",
        (is_raw & F.coalesce(F.col("temperature") > F.lit(HOT_ABOVE), F.lit(False))).alias("temp_flag"),
        (is_raw & F.coalesce((F.col("humidity") > F.lit(DAMP_ABOVE)) | (F.col("humidity") < F.lit(DRY_BELOW)),
                             F.lit(False))).alias("hum_flag"))
