"""Jobs over the readings of all sites as time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.functions.formats import parse_event_time
from thermowatch.operators import bias, levels, quantiles, series, twins
from thermowatch.operators.decode import decode_reading_alert_payloads
from thermowatch.plans.alert_jobs import all_site_readings
from thermowatch.plans.stream_jobs import run_folder
from thermowatch.plans.tables import alert_messages, sensor_parts
from thermowatch.sources.messages import site_prefix

ALERT_SUFFIXES = ("_temperature_alerts", "_humidity_alerts")


def time_weighted_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding means of every site in which sensors count by time, not by number of readings."""
    return series.time_weighted_averages(all_site_readings(spark, folder), parts=sensor_parts(spark, folder))


def regular_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor's temperature and humidity at 5-minute marks, short gaps filled."""
    return series.regular_series(all_site_readings(spark, folder), parts=sensor_parts(spark, folder))


def reading_quantiles(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Median and tails per site and metric for each day with the day before, from summaries kept per day.

    Only days after the latest one in the table of summaries at ``path`` are read, so
    run this on a growing table when a day has ended.
    """
    path = path or run_folder(spark, "day-summaries")
    readings = all_site_readings(spark, folder)
    quantiles.create(spark, path)
    latest = quantiles.read_summaries(spark, path).agg(F.max("day")).first()[0]
    if latest:
        readings = readings.where(F.col("arrival") >= F.date_add(F.lit(latest), 1).cast("timestamp"))
    quantiles.add_days(readings, path)
    summaries = quantiles.read_summaries(spark, path)
    return quantiles.range_quantiles(summaries, quantiles.trailing_ranges(summaries))


def site_reading_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded reading alerts of every site, with ``prefix`` and ``alerted_at``."""
    topic = F.col("topic")
    messages = alert_messages(spark, folder).where(topic.endswith(ALERT_SUFFIXES[0]) | topic.endswith(ALERT_SUFFIXES[1]))
    prefix = F.coalesce(*(site_prefix(topic, suffix) for suffix in ALERT_SUFFIXES))
    return decode_reading_alert_payloads(messages).withColumns({
        "prefix": prefix, "alerted_at": parse_event_time(F.col("ts"))})


def alert_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each published reading alert with what its sensor reported just before."""
    alerts = site_reading_alerts(spark, folder).select(
        "prefix", "topic", "partition", "offset", "sensor_id", "alerted_at", "metric", "value", "code", "message")
    return series.alert_context(alerts, all_site_readings(spark, folder)).drop("prefix")


def sensor_level_shifts(readings: DataFrame) -> DataFrame:
    """Sensors whose temperature level changed for good, and since when."""
    return levels.level_shifts(levels.hourly_levels(readings))


def sensor_twins(readings: DataFrame, path: str | None = None) -> DataFrame:
    """Pairs of sensor ids that belong to one device; the points compared are kept in a table at ``path``."""
    spark = readings.sparkSession
    path = path or run_folder(spark, "sensor-points")
    twins.ranked_points(readings).write.parquet(path)
    return twins.sensor_twins(spark.read.parquet(path))


def sensor_bias(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """How far each sensor reads above or below its site at the same hours; steps are kept in the folder ``path``."""
    path = path or run_folder(spark, "sensor-bias")
    bias.hourly_sums(all_site_readings(spark, folder)).write.parquet(f"{path}/hours")
    return bias.sensor_bias(spark.read.parquet(f"{path}/hours"), path)
