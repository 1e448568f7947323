"""Writing messages and alert tables.

A sink is either a Kafka cluster (Spark's Kafka writer; ``topic`` and
``value`` columns) or an offline table of messages partitioned by topic, so
that each topic's alerts can be read back with partition pruning.  Write
errors propagate: a failed write fails the job or micro-batch rather than
dropping its alerts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class KafkaSink:
    bootstrap_servers: str
    security: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        for key, value in self.security.items():
            opts[key if key.startswith("kafka.") else f"kafka.{key}"] = value
        return opts


@dataclass(frozen=True)
class TableSink:
    """Parquet table under ``path``; ``partition_by`` defaults to ``topic``."""

    path: str
    partition_by: tuple[str, ...] = ("topic",)


def write_messages(messages: DataFrame, sink, mode: str = "append") -> None:
    """Write (topic, value[, ...]) rows to a Kafka cluster or a message table."""
    if isinstance(sink, KafkaSink):
        messages.select("topic", "value").write.format("kafka").options(**sink.options()).save()
        return
    writer = messages.write.mode(mode)
    if sink.partition_by:
        writer = writer.partitionBy(*sink.partition_by)
    writer.parquet(sink.path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; rerunning leaves the table unchanged."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
