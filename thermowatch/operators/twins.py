"""Devices registered under two sensor ids: ids of a site that report nearly the same points.

A point is a minute with its exact temperature and humidity.  All points are put in
one order, those that few ids share first.  Two ids that have 80 % of their points in
common also share one of the first 20 % of each, so only ids that meet on such a
rare point are compared in full.  The order is kept in coarse ranks, which are
counted per id instead of sorting an id's points in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermowatch.operators.alerts import sized_broadcast

POINT = ["prefix", "minute", "temperature", "humidity"]
#: Ranks per number of ids that share a point, and the number from which it no longer matters.
PARTS, MANY = 256, 64
#: Ids or pairs of ids that are broadcast at most (some 50 MB); more are joined by key.
MAX_BROADCAST = 1_000_000


def ranked_points(readings: DataFrame) -> DataFrame:
    """Distinct points of each ``sensor_id`` with their ``rank``; write them to a table before comparing ids."""
    points = readings.select("prefix", "sensor_id", F.date_trunc("minute", "event_time").alias("minute"), "temperature",
                             "humidity").dropna().repartition(*POINT).distinct()
    holders = F.least(F.count("*").over(Window.partitionBy(*POINT)), F.lit(MANY))
    return points.withColumn("rank", holders * PARTS + F.pmod(F.xxhash64(*POINT), F.lit(PARTS)))


def sensor_twins(ranked: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of ids of one site that have ``percent`` of the points found in either in common.

    Returns ``prefix``, ``sensor_a``, ``sensor_b`` (the larger id), ``shared`` and ``similarity``.
    """
    key = ["prefix", "sensor_id"]
    up_to = Window.partitionBy(*key).orderBy("rank")
    counts = ranked.groupBy(*key, "rank").count().withColumns({
        "before": F.sum("count").over(up_to), "size": F.sum("count").over(Window.partitionBy(*key))})
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    sizes = sized_broadcast(counts.groupBy(*key, "size").agg(F.min(F.when(F.col("before") >= first, F.col("rank"))).alias(
        "last")), MAX_BROADCAST)
    rare = ranked.where(F.col("rank") >= 2 * PARTS).join(sizes, key).where("rank <= last")
    a, b = (rare.select(*POINT, F.col("sensor_id").alias(f"sensor_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    near = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    pairs = a.join(b, POINT).where((F.col("sensor_a") < F.col("sensor_b")) & near).select(
        "prefix", "sensor_a", "sensor_b", "size_a", "size_b").distinct()
    a, b = (ranked.select(*POINT, F.col("sensor_id").alias(f"sensor_{x}")) for x in "ab")
    common = a.join(sized_broadcast(pairs, MAX_BROADCAST), ["prefix", "sensor_a"]).join(b, [*POINT, "sensor_b"])
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    return common.groupBy("prefix", "sensor_a", "sensor_b", "size_a", "size_b").agg(F.count("*").alias("shared")).where(
        F.col("shared") * 100 >= either * percent).select(
        "prefix", "sensor_a", "sensor_b", "shared", (F.col("shared") / either).alias("similarity"))
