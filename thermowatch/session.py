"""Session set-up shared by the jobs.

All time handling in this package assumes a UTC session time zone: the wire
format of readings carries explicit offsets, and alert payloads print instants
in UTC.  Jobs call :func:`ensure_utc` before formatting times.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "thermowatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, rocksdb_state: bool = False) -> SparkSession:
    """Create or reuse a session configured for the alert jobs.

    AQE stays on so shuffle partition counts adapt to the real data volume and
    skewed partitions (one chatty sensor or one busy window) are split at run
    time.  The web UI is disabled; jobs are meant to run unattended.
    ``rocksdb_state`` keeps streaming state in RocksDB on local disk instead
    of the JVM heap, for large fleets (distinct sensors never expire); choose
    it before a query's first start, as its checkpoint then fixes it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; formatted times are always UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming state and cut lineage must live on storage every executor and the
    driver can reach, so on a cluster the folder must be configured.  Only a
    local-mode session (one machine, as in tests) without the setting gets a
    fresh folder of its own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="thermowatch-")
        sc.setCheckpointDir(root)
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return root.rstrip("/")
