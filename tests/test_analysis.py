"""Alert agreement, incidents, backtests, outages and single-sensor alerts, on small invented readings."""

import random

from builders import at
from thermowatch.operators.windows import sliding_averages

HOT = (1, None, None, None, 25.0, "hot", None)
HOTTER = (2, None, None, None, 40.0, "hot", None)
DRY = (3, 30.0, None, None, None, "dry", "too dry")


def readings(spark, rows):
    """rows: (site, sensor, seconds, temperature); the humidity is always 50."""
    return spark.createDataFrame([(p, s, at(t), at(t), float(v), 50.0) for p, s, t, v in rows],
                                 "prefix string, sensor_id int, arrival timestamp, event_time timestamp, "
                                 "temperature double, humidity double")


def averages(spark, rows):
    return sliding_averages(readings(spark, rows), keys=("prefix",))


def seconds(moment):
    return None if moment is None else (moment - at(0).replace(tzinfo=None)).total_seconds()


def test_mean_equal_to_a_bound_fires_no_rule(spark):
    # As doubles, (20.0 + 20.1 + 20.2) / 3 lies a hair beside 20.1.
    row = averages(spark, [("a", 1, 5, 20.0), ("a", 1, 6, 20.1), ("a", 1, 7, 20.2)]).first()
    assert row.t_avg == 20.1
