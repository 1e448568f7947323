"""Quantiles of readings for any range of days, from one summary per site, metric and day.

A summary is a KLL sketch: a few thousand of the day's values, whose ranks are off by
about 0.2 percentage points.  Sketches of several days merge into one of the same size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.operators.windows import METRICS
from thermowatch.sources.sinks import overwrite_partitions

#: Size of a sketch: values kept at its top level.
SKETCH_SIZE = 1600
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
SUMMARY = "prefix string, metric string, readings long, sketch binary, day date"


def day_summaries(readings: DataFrame) -> DataFrame:
    """One row per site, metric and UTC day of arrival with a value: number of values and their sketch."""
    metrics = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m, _ in METRICS)))
    values = readings.select("prefix", F.to_date("arrival").alias("day"), metrics.alias("v")).select("prefix", "day", "v.*")
    return values.where("value is not null").groupBy("prefix", "metric", "day").agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def add_days(readings: DataFrame, path: str) -> None:
    """Add the days of ``readings`` to the table of summaries; days that it has already are replaced.

    Give only new days: a filter on ``arrival`` reaches the scan of the messages.
    """
    overwrite_partitions(day_summaries(readings), path, ("day",))


def create(spark: SparkSession, path: str) -> None:
    """Start an empty table of summaries, or leave the one that is there."""
    spark.createDataFrame([], SUMMARY).write.mode("append").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; a filter on ``day`` reads only those days."""
    return spark.read.schema(SUMMARY).parquet(path)


def trailing_ranges(summaries: DataFrame, days: int = 2) -> DataFrame:
    """Ranges ``first_day`` to ``last_day`` of ``days`` days that end on each summarised day."""
    return summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day")).distinct()


def range_quantiles(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Quantiles per site, metric and range of days, for ranges whose last day has a value.

    ``ranges`` has ``first_day`` and ``last_day``.
    """
    key = ["prefix", "metric", "first_day", "last_day"]
    days = F.explode(F.sequence("first_day", "last_day"))
    merged = summaries.join(ranges.withColumn("day", days), "day").groupBy(*key).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        F.max("day").alias("latest"))
    return merged.where("latest = last_day").select(
        *key, "readings", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n) for n, q in QUANTILES.items()))
