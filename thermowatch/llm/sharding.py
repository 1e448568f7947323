"""Weighted rendezvous sharding: a record's key and the list of shards decide where it goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered by one task at a time, about.
SLOT_ROWS = 100_000


def shard_score(key: Column, shard: Column, weight: Column) -> Column:
    """Score of a shard for a key; the shard with the highest score takes the record.

    With u uniform from a hash of key and shard, -weight / ln(u) is highest for
    a shard with a probability in proportion to its weight.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
    return -weight / F.log(uniform)


def best_shard(key: Column, weights: list[float]) -> Column:
    """Struct (score, shard) of the best of the shards 0, 1, ... with the given weights."""
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])
    return F.array_max(F.transform(shards, lambda s: F.struct(
        shard_score(key, s["shard"], s["weight"]).alias("score"), s["shard"].alias("shard"))))


def shard_records(records: DataFrame, weights: list[float], key_col: str = "doc_id", text_col: str = "text",
                  added_weight: float = 1.0) -> DataFrame:
    """Place every record in one of ``len(weights)`` shards and number the records of each shard.

    Adds ``size`` (UTF-8 bytes of the text plus 16 for its record header),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, ... without gaps in each shard)
    and ``grown_shard``, the shard once one more with ``added_weight`` exists:
    records either stay or move to the new shard.  Input columns with these
    names are replaced.

    A null text has no bytes, and the checksum 0.  Records with equal keys,
    null included, share a shard.  Slots are numbered per shard and bucket of
    records, from the running total of the buckets before it, so that no task
    has to order a whole shard.
    """
    buckets = max(1, records.count() // (len(weights) * SLOT_ROWS))
    key, text = F.col(key_col), F.coalesce(F.col(text_col), F.lit(""))
    added = shard_score(key, F.lit(len(weights)), F.lit(float(added_weight)))
    placed = (records.withColumn("size", F.octet_length(text).cast("long") + 16)
              .withColumn("text_crc32", F.crc32(text.cast("binary")))
              .withColumn("_best", best_shard(key, weights))
              .withColumn("shard", F.col("_best.shard"))
              .withColumn("grown_shard", F.when(added > F.col("_best.score"), F.lit(len(weights)))
                          .otherwise(F.col("_best.shard")))
              .withColumn("_bucket", F.pmod(F.xxhash64(key, "text_crc32", F.lit("slot")), F.lit(buckets)))
              .drop("_best"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_bucket").count().select(
        "shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    order = Window.partitionBy("shard", "_bucket").orderBy(key, "text_crc32")
    return (placed.withColumn("slot", F.row_number().over(order).cast("long"))
            .join(offsets, ["shard", "_bucket"])
            .withColumn("slot", F.col("slot") - 1 + F.col("_offset")).drop("_bucket", "_offset"))
