"""Topic messages: landed tables, live Kafka topics and file streams.

Every source returns Kafka's record columns ``topic, partition, offset,
timestamp, value`` so operators do not care where messages come from.  A
site's four topics share a prefix:

* ``{prefix}_building_sensors``   readings           (feed ``raw``)
* ``{prefix}_temperature_alerts`` reading alerts     (feed ``temp_alerts``)
* ``{prefix}_humidity_alerts``    reading alerts     (feed ``hum_alerts``)
* ``{prefix}_alerts``             window alerts      (feed ``spark_alerts``)
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

READINGS_SUFFIX = "_building_sensors"

# Feed name -> topic suffix, in display order.
FEED_SUFFIXES = {
    "raw": "_building_sensors",
    "temp_alerts": "_temperature_alerts",
    "hum_alerts": "_humidity_alerts",
    "spark_alerts": "_alerts",
}


def readings_topic(prefix: str) -> str:
    return f"{prefix}{READINGS_SUFFIX}"


def feed_topics(prefix: str) -> dict[str, str]:
    """Feed name -> full topic name for one site."""
    return {feed: f"{prefix}{suffix}" for feed, suffix in FEED_SUFFIXES.items()}


def alert_topics(prefix: str) -> list[str]:
    topics = feed_topics(prefix)
    return [topics["temp_alerts"], topics["hum_alerts"], topics["spark_alerts"]]


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed copy of one or more topics (Parquet with the record columns)."""
    return spark.read.parquet(path).select(*MESSAGE_COLUMNS)


def on_topics(messages: DataFrame, topics: list[str]) -> DataFrame:
    """Messages of the listed topics, matched exactly (case-sensitive).

    The filter is on a plain column, so it reaches the Parquet scan and prunes
    partitions of a table partitioned by topic.
    """
    if len(topics) == 1:
        return messages.where(F.col("topic") == F.lit(topics[0]))
    return messages.where(F.col("topic").isin(*topics))


def topic_source(messages: DataFrame, prefix: str = "campus", start: str = "earliest") -> DataFrame:
    """The readings topic of one site, from the earliest or the latest offset.

    On a landed table ``latest`` means nothing has arrived yet after the read
    position, so a batch read returns no rows.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    out = on_topics(messages, [readings_topic(prefix)])
    if start == "latest":
        out = out.where(F.lit(False))
    return out


def multi_topic_source(tables: list[DataFrame], topics: list[str]) -> DataFrame:
    """Several topics at once from several message tables, topic kept per row."""
    parts = [on_topics(t.select(*MESSAGE_COLUMNS), topics) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def site_prefix(topic: Column, suffix: str = READINGS_SUFFIX) -> Column:
    """Prefix of a topic name with the given suffix, else null."""
    return F.when(topic.endswith(suffix),
                  F.expr(f"substring(topic, 1, length(topic) - {len(suffix)})"))


# --- live sources ---------------------------------------------------------

def kafka_options(bootstrap_servers: str, topics: list[str] | None, starting_offsets: str = "earliest",
                  security: dict[str, str] | None = None,
                  max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None, pattern: str | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source.

    Subscribe to a list of ``topics`` or to a ``pattern`` such as
    ``.*_building_sensors`` (every site).  Connection and credentials come
    from the caller (``security`` holds ``kafka.*`` options such as the SASL
    settings).  The Kafka connector package for the running Spark version
    must be on the classpath.
    """
    subscription = {"subscribePattern": pattern} if pattern else {"subscribe": ",".join(topics or [])}
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        **subscription,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    for key, value in (security or {}).items():
        opts[key if key.startswith("kafka.") else f"kafka.{key}"] = value
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Live topic records from Kafka, as the record columns."""
    return spark.readStream.format("kafka").options(**options).load().select(*MESSAGE_COLUMNS)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed message files as a stream: each new Parquet file is new input.

    ``path`` is a folder of message files, or a single file, in which
    case its folder is watched for that file name.  Files are taken in
    modification-time order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(location):
        folder, name = os.path.split(path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select(*MESSAGE_COLUMNS)
