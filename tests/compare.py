"""Helpers to compare Spark results with DuckDB statements as bags of rows."""

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ("sensor_messages", "alert_messages", "alert_rules")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_rows, duck_rows, limit=5):
    a, b = bag(spark_rows), bag(duck_rows)
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (
        f"spark-only {list(only_a.items())[:limit]} duckdb-only {list(only_b.items())[:limit]}")
