"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.session import checkpoint_root

#: Rows of two or three numbers that are small enough to send to every executor (tens of MB).
BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other run uses."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once and read it back: cuts its lineage and survives lost executors."""
    return stored(df, new_folder(df.sparkSession, name))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a frame to a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _location(spark: SparkSession, path: str):
    """A path and the file system it is in."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark reads."""
    folder, storage = _location(spark, path)
    return storage.exists(folder)


class Successive:
    """A table that each step of a loop replaces: only the newest version stays on disk."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def put(self, df: DataFrame) -> DataFrame:
        """Write the next version, computed from the last one, then remove that one."""
        last, self.path = self.path, new_folder(self.spark, self.name)
        df = stored(df, self.path)
        if last:
            folder, storage = _location(self.spark, last)
            storage.delete(folder, True)
        return df


def small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a frame of few narrow rows for broadcasting; with more rows Spark joins by shuffling."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
