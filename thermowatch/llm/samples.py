"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, per_label: int, id_col: str, label_col: str) -> DataFrame:
    """Up to ``per_label`` ids of each label: those with the smallest hashes.

    Rows are first counted by label and leading bits of the hash.  The counts say
    up to which bits rows are needed, and only those are ranked, so a label that
    most rows carry is no burden.
    """
    rows = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        id_col, label_col, F.xxhash64(id_col).alias("_hash")).withColumn("_bits", F.shiftright("_hash", 47))
    counts = rows.groupBy(label_col, "_bits").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(label_col).orderBy("_bits").rowsBetween(Window.unboundedPreceding, -1))
    last = counts.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < per_label).groupBy(
        label_col).agg(F.max("_bits").alias("_last"))
    few = rows.join(F.broadcast(last), label_col).where("_bits <= _last")  # a row per label
    order = Window.partitionBy(label_col).orderBy("_hash", id_col)
    return few.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).select(id_col, label_col)


def fold(id_col: str, folds: int):
    """Fold 0 .. folds-1 of a row, from a checksum of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))
