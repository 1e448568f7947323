"""Matching averages and readings against the rule table.

Window path: a (window, rule) pair fires on a band test of the two averages
(:func:`band_outside` by default, :func:`band_inside` for the documented
polarity).  Each bound is used or unused on its own; comparisons are strict
and a null average never fires.

Reading path: every reading is unpivoted to one row per metric and joined on
``metric`` to the rules reshaped as one band per (rule, metric), so the join
is an equi-join with a range condition and the readings are never shuffled.
By default a band needs both bounds (:func:`reading_breach`); with
``require_both_bounds=False`` each bound counts on its own.

The rule table is a small hand-edited sheet.  It is broadcast after a row
count shows it is within ``MAX_BROADCAST_RULES``; a larger table is joined
without the hint and Spark plans the join by size.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.functions.formats import threshold_label
from thermowatch.sources.rules import UNUSED

log = logging.getLogger(__name__)

MAX_BROADCAST_RULES = 100_000

WINDOW_ALERT_COLUMNS = ["window_start", "window_end", "t_avg", "h_avg", "cond_id", "code", "message"]
READING_ALERT_COLUMNS = ["topic", "sensor_id", "ts", "metric", "value", "threshold", "code", "message"]

# Metric name -> (average column, rule min column, rule max column).
WINDOW_METRICS = {
    "humidity": ("h_avg", "humidity_min", "humidity_max"),
    "temperature": ("t_avg", "temperature_min", "temperature_max"),
}


def sized_broadcast(rules: DataFrame, max_rows: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Broadcast ``rules`` only when its row count is within ``max_rows``.

    A table derived from one already marked for broadcast by a caller that
    checked its size is broadcast without counting again.
    """
    if _is_broadcast(rules):
        return F.broadcast(rules)
    n = rules.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(rules)
    log.warning("rule table has more than %d rows; joining without broadcast", max_rows)
    return rules


def _is_broadcast(df: DataFrame) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def used(bound: Column) -> Column:
    """A bound is used when it is neither null nor the unused marker."""
    return bound.isNotNull() & (bound != F.lit(UNUSED))


def _outside_metric(avg: Column, lo: Column, hi: Column) -> Column:
    return (used(lo) & (avg < lo)) | (used(hi) & (avg > hi))


def _inside_metric(avg: Column, lo: Column, hi: Column) -> Column:
    any_used = used(lo) | used(hi)
    lo_ok = ~used(lo) | (avg >= lo)
    hi_ok = ~used(hi) | (avg <= hi)
    return avg.isNotNull() & any_used & lo_ok & hi_ok


def band_outside() -> Column:
    """True when an average is strictly outside a used bound of its metric."""
    out = F.lit(False)
    for avg, lo, hi in WINDOW_METRICS.values():
        out = out | F.coalesce(_outside_metric(F.col(avg), F.col(lo), F.col(hi)), F.lit(False))
    return out


def rule_fires(t_avg: Column, h_avg: Column, rule: Column) -> Column:
    """The test of :func:`band_outside` for given averages and a struct of rule bounds."""
    averages = {"t_avg": t_avg, "h_avg": h_avg}
    fires = [F.coalesce(_outside_metric(averages[avg], rule[lo], rule[hi]), F.lit(False))
             for avg, lo, hi in WINDOW_METRICS.values()]
    return fires[0] | fires[1]


def band_inside() -> Column:
    """True when for either metric the average satisfies every used bound.

    A metric counts only if the rule uses at least one of its bounds and the
    average is not null; ends are included.
    """
    out = F.lit(False)
    for avg, lo, hi in WINDOW_METRICS.values():
        out = out | F.coalesce(_inside_metric(F.col(avg), F.col(lo), F.col(hi)), F.lit(False))
    return out


def band_test(match: str) -> Column:
    if match == "outside":
        return band_outside()
    if match == "inside":
        return band_inside()
    raise ValueError("match must be 'outside' or 'inside'")


def window_rule_join(averages: DataFrame, rules: DataFrame, match: str = "outside",
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (window, rule row) whose band test fires.

    The test is the join condition, so pairs that do not fire are never
    materialised.  Repeated rule rows give repeated alerts.
    """
    joined = averages.join(sized_broadcast(rules), on=band_test(match), how="inner")
    return joined.select(*keys, *WINDOW_ALERT_COLUMNS)


def band_table(averages: DataFrame, rules: DataFrame, match: str = "outside") -> DataFrame:
    """Every (window, rule row) pair with its band test result in ``fires``.

    This report is windows x rules by definition; the rule side is the small,
    size-checked sheet, so it is a broadcast nested-loop join that never
    shuffles the windows.
    """
    joined = averages.join(sized_broadcast(rules), on=F.lit(True), how="inner")
    return joined.select("window_start", "window_end", "cond_id", "code", band_test(match).alias("fires"))


# --- reading path ---------------------------------------------------------

def reading_bands(rules: DataFrame) -> DataFrame:
    """Rules reshaped to one band per (rule row, metric), with the label text."""
    per_metric = [
        F.struct(F.lit(metric).alias("metric"), F.col(lo).alias("lo"), F.col(hi).alias("hi"))
        for metric, (_, lo, hi) in WINDOW_METRICS.items()
    ]
    return (rules.withColumn("band", F.explode(F.array(*per_metric)))
            .select("cond_id", "code", "message", "band.metric", "band.lo", "band.hi",
                    *([c for c in ["rule_row"] if c in rules.columns]))
            .withColumn("threshold", threshold_label(F.col("lo"), F.col("hi"))))


def unpivot_metrics(readings: DataFrame, extra: tuple[str, ...] = ("sensor_id", "ts")) -> DataFrame:
    """One row per (reading, metric) with a non-null value."""
    pairs = F.array(F.struct(F.lit("temperature").alias("metric"), F.col("temperature").alias("value")),
                    F.struct(F.lit("humidity").alias("metric"), F.col("humidity").alias("value")))
    return (readings.select(*extra, F.explode(pairs).alias("m"))
            .select(*extra, "m.metric", "m.value")
            .where(F.col("value").isNotNull()))


def reading_breach(value: Column, lo: Column, hi: Column, require_both_bounds: bool = True) -> Column:
    """Per-reading band test.

    With ``require_both_bounds`` (the per-reading default) a band is checked
    only when both bounds are used; otherwise each used bound counts alone.
    """
    if require_both_bounds:
        return used(lo) & used(hi) & ((value < lo) | (value > hi))
    return (used(lo) & (value < lo)) | (used(hi) & (value > hi))


def alert_topic(prefix: str, metric: Column) -> Column:
    """Route by metric: temperature alerts to one topic, the rest to the other."""
    return F.when(metric == F.lit("temperature"), F.lit(f"{prefix}_temperature_alerts")) \
        .otherwise(F.lit(f"{prefix}_humidity_alerts"))


def reading_rule_join(readings: DataFrame, rules: DataFrame, prefix: str = "campus",
                      require_both_bounds: bool = True) -> DataFrame:
    """One row per (reading, rule row, breached metric), routed to its topic.

    ``ts`` is passed through as text: the per-reading path never needs the
    event time, so late readings and readings with a bad ``ts`` still alert.
    """
    values = unpivot_metrics(readings)
    bands = sized_broadcast(reading_bands(rules))
    cond = (values["metric"] == bands["metric"]) & reading_breach(
        values["value"], bands["lo"], bands["hi"], require_both_bounds)
    joined = values.join(bands, on=cond, how="inner")
    return joined.select(alert_topic(prefix, values["metric"]).alias("topic"), "sensor_id", "ts",
                         values["metric"].alias("metric"), "value", "threshold", "code", "message")


def reading_breach_counts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (rule row, metric): readings checked and readings breaching.

    Readings are first reduced to a histogram of (metric, value) with a
    map-side combine; values carry limited precision, so the histogram is
    small whatever the input volume, and the rule test runs on it.
    ``checked`` is 0 for a band without both bounds.
    """
    hist = unpivot_metrics(readings, extra=()).groupBy("metric", "value").agg(F.count(F.lit(1)).alias("n"))
    numbered = rules.withColumn("rule_row", F.monotonically_increasing_id())
    bands = reading_bands(numbered)
    both = used(F.col("lo")) & used(F.col("hi"))
    # Only the rules are broadcast; each task then sends one row per band.
    counts = (hist.join(sized_broadcast(bands), on="metric").groupBy("rule_row", "metric")
              .agg(F.sum(F.when(both & F.col("value").isNotNull(), F.col("n"))).alias("checked"),
                   F.sum(F.when(reading_breach(F.col("value"), F.col("lo"), F.col("hi")), F.col("n"))).alias("breached")))
    return bands.join(counts, on=["rule_row", "metric"], how="left").select(
        "cond_id", "code", "metric", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("checked", "breached")])
