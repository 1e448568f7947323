"""Access to the landed tables of a deployment folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thermowatch.session import ensure_utc
from thermowatch.sources.messages import read_message_table
from thermowatch.sources.rules import read_rule_sheet

SENSOR_MESSAGES = "sensor_messages"
ALERT_MESSAGES = "alert_messages"
ALERT_RULES = "alert_rules"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def idle_cores(table: DataFrame) -> int:
    """All cores of the cluster if at least half of them would idle for want of file splits, else 0."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return cores if 2 * table.rdd.getNumPartitions() <= cores else 0


def sensor_parts(spark: SparkSession, folder: str) -> int:
    """Partitions for jobs that deal readings by sensor: 16 for each file split.

    A split of 128 MB holds some 5 million readings, so a task keeps about 300,000
    in memory however large the table is.
    """
    return 16 * spark.read.parquet(table_path(folder, SENSOR_MESSAGES)).rdd.getNumPartitions()


def spread(df: DataFrame) -> DataFrame:
    """Deal an input of few file splits round-robin to all cores.

    Decoding JSON is CPU-bound, and worth this shuffle when most cores would
    otherwise idle.  Tables with more splits are read as they are.
    """
    cores = idle_cores(df)
    return df.repartition(cores) if cores else df


def sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return spread(read_message_table(spark, table_path(folder, SENSOR_MESSAGES)))


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return spread(read_message_table(spark, table_path(folder, ALERT_MESSAGES)))


def rule_sheet(spark: SparkSession, folder: str, missing_ok: bool = False) -> DataFrame:
    return read_rule_sheet(spark, table_path(folder, ALERT_RULES), missing_ok=missing_ok)
