"""Sensor readings as time series: time-weighted means, regular marks, and what came before an alert.

A sensor's readings are irregular, so each reading must know the next one.  A busy
sensor may send a large share of all readings; its time line is therefore cut into
chunks that different tasks put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.operators.windows import METRICS, _seconds

SECOND = 1_000_000
#: Length of the chunks of one sensor's time line when looking back without limit.
LOOKBACK_CHUNK_US = 6 * 3600 * SECOND


def _floor(us: Column, step: int) -> Column:
    """Number of the ``step``-long part of the time line that holds ``us``."""
    return ((us - F.pmod(us, F.lit(step))) / step).cast("long")


def following_values(readings: DataFrame, reach_us: int, parts: int | None = None, unmeasured: bool = False) -> DataFrame:
    """Values of each sensor and metric in time order, each with the next one if it comes within ``reach_us``.

    Columns: ``prefix, sensor_id, metric, at, value, next_at, next_value, leads``, times in
    microseconds.  Different numbers at one time count as their mean, equal ones once.
    ``leads`` marks the first value of each chunk.  With ``unmeasured``, readings without
    any value stay, with null as metric.

    A chunk also gets the readings of the first ``reach_us`` after its end, so that
    its last values find their next; one shuffle, to ``parts`` partitions, serves all steps.
    """
    chunk_us, at = 4 * reach_us, F.col("at")
    measured = F.coalesce(*(m for m, _ in METRICS)).isNotNull()
    pairs = F.array(*(F.struct(F.when(measured, F.lit(m)).alias("metric"), F.col(m).alias("value")) for m, _ in METRICS))
    values = readings.where("sensor_id is not null and event_time is not null").select(
        "prefix", "sensor_id", F.unix_micros("event_time").alias("at"), F.explode(pairs).alias("v"))
    chunk = _floor(at, chunk_us)
    chunks = F.when(F.pmod(at, F.lit(chunk_us)) <= reach_us, F.array(chunk, chunk - 1)).otherwise(F.array(chunk))
    key = ["prefix", "sensor_id", "metric", "chunk"]
    values = values.select("prefix", "sensor_id", "at", "v.*", F.explode(chunks).alias("chunk")).where(
        "value is not null or metric is null" if unmeasured else "value is not null")
    dealt = values.repartition(parts, *key) if parts else values.repartition(*key)
    points = dealt.distinct().groupBy(*key, "at").agg(F.avg("value").alias("value"))
    order = Window.partitionBy(*key).orderBy("at")
    near = F.lead("at").over(order) - at <= reach_us
    return points.withColumns({"next_at": F.when(near, F.lead("at").over(order)),
                               "next_value": F.when(near, F.lead("value").over(order)),
                               "leads": F.lag("at").over(order).isNull()}).where(chunk == F.col("chunk")).drop("chunk")


def time_weighted_averages(readings: DataFrame, hold="30 minutes", length="60 seconds", slide="30 seconds",
                           parts: int | None = None) -> DataFrame:
    """Means per site and sliding window in which each value counts by how long it holds.

    A value holds until its sensor's next one, at most for ``hold``.  ``readings``
    have ``prefix``; ``length`` is a multiple of ``slide``.  Returns ``prefix``,
    ``window_start``, ``window_end``, ``t_avg``, ``h_avg`` for windows in which some
    value holds.

    Values are first added up per pane of one slide, so windows are sums of few rows.
    """
    hold_us, length_us, slide_us = (_seconds(x) * SECOND for x in (hold, length, slide))
    if length_us % slide_us:
        raise ValueError("window length must be a multiple of the slide")
    until = F.coalesce("next_at", F.col("at") + hold_us)
    held = following_values(readings, hold_us, parts).withColumn("until", until)
    panes = held.withColumn("pane", F.explode(F.sequence(_floor(F.col("at"), slide_us), _floor(F.col("until") - 1, slide_us))))
    begin = F.col("pane") * slide_us
    weight = F.least("until", begin + slide_us) - F.greatest("at", begin)
    sums = []
    for metric, short in METRICS:
        own = F.when(F.col("metric") == metric, weight)
        sums += [F.sum(own).alias(f"{short}_time"), F.sum(own * F.col("value")).alias(f"{short}_sum")]
    panes = panes.groupBy("prefix", "pane").agg(*sums)
    first = F.explode(F.sequence(F.col("pane") - (length_us // slide_us - 1), F.col("pane")))
    windows = panes.withColumn("first", first).groupBy("prefix", "first").agg(
        *(F.try_divide(F.sum(f"{short}_sum"), F.sum(f"{short}_time")).alias(f"{short}_avg") for _, short in METRICS))
    start = F.col("first") * slide_us
    return windows.select("prefix", F.timestamp_micros(start).alias("window_start"),
                          F.timestamp_micros(start + length_us).alias("window_end"), "t_avg", "h_avg")


def regular_series(readings: DataFrame, step="5 minutes", gap="30 minutes", parts: int | None = None) -> DataFrame:
    """One value per sensor and ``step`` for every UTC day with a reading, on straight lines between readings.

    Marks between values more than ``gap`` apart stay null.  Returns ``prefix``,
    ``sensor_id``, ``mark``, ``temperature``, ``humidity``.  ``step`` divides a day.

    Each value fills the marks up to the next one, wherever the day ends.  Only values
    that fill a mark, and one of each chunk that lists its day, go on to their sensor's
    day; its marks are made and filled there, so they are never shuffled.
    """
    step_us, day_us = _seconds(step) * SECOND, 86_400 * SECOND
    a_day, at, mark = day_us // step_us, F.col("at"), F.col("mark")
    known = following_values(readings, _seconds(gap) * SECOND, parts, unmeasured=True).withColumns({
        "first": _floor(at + (step_us - 1), step_us), "last": _floor(F.coalesce(F.col("next_at") - 1, "at"), step_us)})
    own = _floor(at, day_us)
    key = ["prefix", "sensor_id", "day"]
    pieces = known.where("first <= last or leads").withColumn("day", F.explode(F.sequence(own, F.greatest(own, _floor(F.col("last"), a_day)))))
    pieces = pieces.withColumn("listed", F.col("day") == own).drop("leads")
    pieces = pieces.repartition(parts, *key) if parts else pieces.repartition(*key)
    begin, end = F.col("day") * a_day, (F.col("day") + 1) * a_day - 1
    lister = F.col("listed") & (F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("listed"))) == 1)
    low, high = F.greatest("first", begin), F.least("last", end)
    marks = pieces.withColumn("lister", lister).withColumn("mark", F.explode(
        F.when(F.col("lister"), F.sequence(begin, end)).when(low <= high, F.sequence(low, high))))
    share = (mark * step_us - at) / (F.col("next_at") - at)
    line = F.when(share > 0, F.col("value") * (1 - share) + F.col("next_value") * share)
    value = F.when(mark.between(F.col("first"), F.col("last")), F.coalesce(line, "value"))
    return marks.groupBy(*key, "mark").agg(
        F.bool_or("lister").alias("listed"), *(F.max(F.when(F.col("metric") == m, value)).alias(m) for m, _ in METRICS)).where(
        "listed").select("prefix", "sensor_id", F.timestamp_micros(mark * step_us).alias("mark"), *(m for m, _ in METRICS))


def alert_context(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Each alert with its sensor's last reading before it: ``read_at``, ``temperature``, ``humidity``.

    ``alerts`` have ``prefix``, ``sensor_id`` and ``alerted_at``; both tables may have
    further columns, those of the alerts are kept.  Only readings strictly before
    ``alerted_at`` count; of several at one time the latest to arrive, then the one
    of the highest partition and offset.  Every alert gives one row, also repeated
    ones and those without sensor or time.

    Alerts and readings are put in order together, chunk by chunk of each sensor's
    time line; a small table carries the last reading of earlier chunks on.
    """
    shown = ("event_time", "arrival", "partition", "offset", "temperature", "humidity")
    reading = F.struct(*shown)
    timed = F.col("sensor_id").isNotNull() & F.col("alerted_at").isNotNull()
    alert = F.struct(*alerts.columns)
    key = ["prefix", "sensor_id", "chunk"]
    both = alerts.where(timed).select(
        "prefix", "sensor_id", _floor(F.unix_micros("alerted_at"), LOOKBACK_CHUNK_US).alias("chunk"), alert.alias("alert"),
        F.lit(None).cast(_type_of(readings, reading)).alias("reading"))
    both = both.union(readings.where("sensor_id is not null and event_time is not null").select(
        "prefix", "sensor_id", _floor(F.unix_micros("event_time"), LOOKBACK_CHUNK_US).alias("chunk"),
        F.lit(None).cast(_type_of(alerts, alert)).alias("alert"), reading.alias("reading"))).repartition(*key)
    within = Window.partitionBy(*key).orderBy(
        F.coalesce("alert.alerted_at", "reading.event_time"), F.col("alert").isNull(), "reading")
    placed = both.withColumn("near", F.last("reading", True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = both.groupBy(*key).agg(F.max("reading").alias("latest"), F.count("alert").alias("alerts"))
    before = Window.partitionBy("prefix", "sensor_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("far", F.last("latest", True).over(before)).where("alerts > 0").select(*key, "far")
    found = placed.where("alert is not null").join(chunks, key, "left").select(
        "alert", F.coalesce("near", "far").alias("last"))
    rest = alerts.where(~timed).select(alert.alias("alert"), F.lit(None).cast(_type_of(readings, reading)).alias("last"))
    context = [F.col("last.event_time").alias("read_at"), "last.temperature", "last.humidity"]
    return found.union(rest).select("alert.*", *context)


def _type_of(df: DataFrame, column: Column):
    return df.select(column.alias("c")).schema["c"].dataType
