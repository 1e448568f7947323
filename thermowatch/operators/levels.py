"""Sensors whose temperature level changed for good: cumulative sums over hourly medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels are decimals, so that sums return to exactly 0; readings beyond the range count as its ends.
LEVEL, FARTHEST = "decimal(25,10)", 1e12


def hourly_levels(readings: DataFrame) -> DataFrame:
    """Median temperature per site, sensor and hour of arrival, as ``level``.

    Tasks first count equal values, so an hour of a busy sensor takes one entry per different value.
    """
    value = F.greatest(F.least("temperature", F.lit(FARTHEST)), F.lit(-FARTHEST))
    return readings.where("sensor_id is not null and temperature is not null").groupBy(
        "prefix", "sensor_id", F.date_trunc("hour", "arrival").alias("hour")).agg(F.median(value).cast(LEVEL).alias("level"))


def level_shifts(levels: DataFrame, slack: int = 2, limit: int = 48, learn: str = "24 hours") -> DataFrame:
    """Sensors that have moved away from their first level and not come back.

    The base is the median level of a sensor's first ``learn``.  From then on each
    hour adds its distance from the base less ``slack`` to a sum that never falls
    below 0, one sum upwards and one downwards.  Returns ``prefix``, ``sensor_id``,
    ``direction``, ``since`` (the hour in which the sum last left 0), ``base`` and
    ``excess`` (the sum) where the last sum exceeds ``limit``.

    Such a sum ends as the largest sum of the last hours, whatever their number, so
    window functions over one row per sensor and hour find it.
    """
    sensor = Window.partitionBy("prefix", "sensor_id")
    learned = F.col("hour") < F.min("hour").over(sensor) + F.expr(f"interval {learn}")
    based = levels.withColumn("learned", learned).withColumn(
        "base", F.median(F.when(F.col("learned"), F.col("level"))).over(sensor).cast(LEVEL)).where("not learned")
    to_end = sensor.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, 0)

    def largest(direction: str) -> Column:
        return F.max(F.struct(F.col(direction).alias("excess"), F.col("hour").alias("since"))).alias(direction)

    rise = F.col("level") - F.col("base")
    sums = based.withColumns({"up": F.sum(rise - slack).over(to_end), "down": F.sum(-rise - slack).over(to_end)})
    ends = sums.groupBy("prefix", "sensor_id", "base").agg(largest("up"), largest("down"))
    both = F.explode(F.array(*(F.struct(F.lit(d).alias("direction"), f"{d}.since", f"{d}.excess") for d in ("up", "down"))))
    return ends.select("prefix", "sensor_id", "base", both.alias("end")).where(F.col("end.excess") > limit).select(
        "prefix", "sensor_id", "end.direction", "end.since", F.col("base").cast("double").alias("base"),
        F.col("end.excess").cast("double").alias("excess"))
