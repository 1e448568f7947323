"""Small message tables built inside tests."""

import datetime as dt
import json

from thermowatch.sources.messages import MESSAGE_SCHEMA

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    return at(seconds).isoformat(timespec="milliseconds")


def reading(sensor_id, seconds, temperature, humidity) -> bytes:
    return json.dumps({"sensor_id": sensor_id, "ts": iso(seconds), "temperature": temperature,
                       "humidity": humidity}).encode()


def messages(spark, rows, topic="campus_building_sensors"):
    """rows: iterable of value bytes, or (topic, partition, offset, arrival seconds, value)."""
    out = []
    for i, r in enumerate(rows):
        if isinstance(r, tuple):
            out.append((r[0], r[1], r[2], at(r[3]), r[4]))
        else:
            out.append((topic, 0, i, at(i), r))
    return spark.createDataFrame(out, MESSAGE_SCHEMA)
