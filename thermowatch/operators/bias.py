"""How far each sensor reads above or below its site at the same hours.

Every value is taken as the level of its site in that hour plus the constant bias of
its sensor.  The least-squares biases solve one linear equation per sensor; the
conjugate gradient method finds them with sums per hour and per sensor only, so no
matrix is built and every step is a job over counts and sums per sensor and hour.

Each step is written to a table, which cuts the lineage and outlasts lost executors.
Starting from 0 the biases, weighted by numbers of values, always add up to 0 among
sensors that can be compared, so these groups need not be found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.operators.windows import METRICS

SENSOR, HOUR = ["prefix", "metric", "sensor_id"], ["prefix", "metric", "hour"]


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Number ``n`` and ``total`` of the values per site, metric, sensor and hour of arrival."""
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m, _ in METRICS)))
    return readings.where("sensor_id is not null").select(
        "prefix", "sensor_id", F.date_trunc("hour", "arrival").alias("hour"), values.alias("v")).select(
        "prefix", "v.metric", "sensor_id", "hour", "v.value").where("value is not null").groupBy(*SENSOR, "hour").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"))


def _less_hour_means(cells: DataFrame, total: str) -> DataFrame:
    """Per sensor, its ``total`` less what it would be if each value were the mean of its hour, as ``rest``."""
    means = cells.groupBy(*HOUR).agg((F.sum(total) / F.sum("n")).alias("mean"))
    return cells.join(means, HOUR).groupBy(*SENSOR).agg(
        F.sum("n").alias("readings"), F.sum(F.col(total) - F.col("n") * F.col("mean")).alias("rest"))


def sensor_bias(cells: DataFrame, folder: str, precision: float = 1e-12, most_steps: int = 2000) -> DataFrame:
    """``bias`` and number of ``readings`` per site, sensor and metric.

    ``cells`` is a stored table of :func:`hourly_sums`; ``folder`` receives the steps.
    The steps end when the error left in the equations is ``precision`` of the first one.
    """
    # error: what the equations lack; move: the direction of the next step
    state = _less_hour_means(cells, "total").select(
        *SENSOR, "readings", F.lit(0.0).alias("bias"), F.col("rest").alias("error"),
        (F.col("rest") / F.col("readings")).alias("move"))
    first = None
    for step in range(most_steps):
        moved = cells.join(state.select(*SENSOR, "move"), SENSOR).withColumn("total", F.col("n") * F.col("move"))
        state.join(_less_hour_means(moved, "total").select(*SENSOR, "rest"), SENSOR).write.parquet(f"{folder}/step-{step}")
        state = cells.sparkSession.read.parquet(f"{folder}/step-{step}")
        sums = state.agg(*(F.coalesce(F.sum(F.expr(e)), F.lit(0.0)).alias(name) for name, e in {
            "error": "error * error / readings", "cross": "error * rest / readings", "rest": "rest * rest / readings",
            "slope": "move * rest"}.items())).first()
        first = sums.error if first is None else first
        if sums.error <= first * precision**2 or sums.slope <= 0:
            return state.select("prefix", "sensor_id", "metric", "readings", "bias")
        length = sums.error / sums.slope
        left = max(0.0, sums.error - 2 * length * sums.cross + length**2 * sums.rest)
        error = F.col("error") - length * F.col("rest")
        state = state.select(*SENSOR, "readings", (F.col("bias") + length * F.col("move")).alias("bias"), error.alias("error"),
                             (error / F.col("readings") + left / sums.error * F.col("move")).alias("move"))
    raise RuntimeError(f"sensor biases are not precise after {most_steps} steps")
