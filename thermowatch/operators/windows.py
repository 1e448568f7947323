"""Sliding event-time window averages.

Windows are half-open ``[start, start + length)`` and start at multiples of
``slide`` since the epoch, so a reading lies in ``length / slide`` windows.

Batch plan (pane aggregation): when ``length`` is a multiple of ``slide`` the
time line is cut into panes of one slide.  Readings are first reduced to one
partial aggregate per (keys, pane) -- a map-side combine, so the shuffle moves
one row per pane and task whatever the input volume or the skew of a single
busy sensor -- and each window is then the sum of its ``length / slide``
consecutive panes.  Input rows are never duplicated, unlike a window
expansion.

With many keys, such as sensors, most panes hold one reading and combining them
in each task only fills its memory.  Readings are then dealt by key and stretch of
time first, to as many partitions as the caller's input needs (``parts``); that one
shuffle serves panes and windows, and a busy key is still spread over many tasks.

Means are computed from exact decimal sums so that results do not depend on
partitioning or row order.  If a value has more digits than the decimal, or a
sum overflows it, the window's mean comes from its double sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL = "decimal(38,10)"
#: With many keys, a key's panes are kept together in stretches of this many.
STRETCH = 120
METRICS = (("temperature", "t"), ("humidity", "h"))


def _seconds(x) -> int:
    if isinstance(x, (int, float)):
        return int(x)
    num, unit = str(x).split()
    mult = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(num) * mult


def fitting_decimal(x: Column) -> Column:
    """The value as a decimal, null if that would change it."""
    dec = x.try_cast(DECIMAL)
    return F.when(dec.cast("double") == x, dec)


def partial_sums(prefix_out: str = "") -> list[Column]:
    """Aggregates that can be summed across panes: counts, decimal and double sums."""
    cols = [F.count(F.lit(1)).alias(f"{prefix_out}n")]
    for metric, short in METRICS:
        x = F.col(metric)
        dec = fitting_decimal(x)
        cols += [F.count(x).alias(f"{prefix_out}{short}_n"),
                 F.when(F.try_sum(dec).isNull(), F.lit(0)).otherwise(F.count(dec)).alias(f"{prefix_out}{short}_dn"),
                 F.try_sum(dec).alias(f"{prefix_out}{short}_ds"),
                 F.sum(x).alias(f"{prefix_out}{short}_fs")]
    return cols


def merge_sums() -> list[Column]:
    """Sum partial aggregates produced by :func:`partial_sums`."""
    cols = [F.sum("n").alias("n")]
    for _, short in METRICS:
        cols += [F.sum(f"{short}_n").alias(f"{short}_n"), F.sum(f"{short}_dn").alias(f"{short}_dn"),
                 F.try_sum(f"{short}_ds").alias(f"{short}_ds"), F.sum(f"{short}_fs").alias(f"{short}_fs")]
    return cols


def minus_sums(own: str) -> dict[str, Column]:
    """Merged sums without the part in the struct ``own``: counts and sums of the other rows."""
    zero = F.lit(0).cast(DECIMAL)
    rest = {"n": F.col("n") - F.col(own)["n"]}
    for _, short in METRICS:
        for part in ("n", "dn", "fs"):
            name = f"{short}_{part}"
            rest[name] = F.col(name) - F.coalesce(F.col(own)[name], F.lit(0))
        name = f"{short}_ds"
        rest[name] = F.try_subtract(F.coalesce(name, zero), F.coalesce(F.col(own)[name], zero))
    return rest


def exact_quotient(total: Column, n: Column) -> Column:
    """``total / n`` as a double; a mean of up to ten decimals is the double nearest to it.

    Dividing doubles can miss such a mean by a hair, and so fire a rule whose
    bound is exactly that number.
    """
    mean = F.try_divide(total, n).try_cast("decimal(20,10)")
    return F.when(mean * n.try_cast("decimal(17,0)") == total, mean.cast("double")).otherwise(total.cast("double") / n)


def mean_of(short: str) -> Column:
    """Mean from merged sums: exact decimal sum when every value fitted."""
    n, dn, ds, fs = (F.col(f"{short}_{s}") for s in ("n", "dn", "ds", "fs"))
    exact = (dn == n) & ds.isNotNull()
    return F.when(n > 0, F.when(exact, exact_quotient(ds, n)).otherwise(fs / n))


def exact_mean(x: Column) -> Column:
    """Single-aggregate form of the exact mean (for streaming aggregations)."""
    dec = fitting_decimal(x)
    exact = (F.count(dec) == F.count(x)) & F.try_sum(dec).isNotNull()
    return F.when(F.count(x) > 0,
                  F.when(exact, exact_quotient(F.try_sum(dec), F.count(x))).otherwise(F.sum(x) / F.count(x)))


def pane_index(ts: Column, slide_s: int) -> Column:
    """Index of the slide-long pane holding ``ts`` (exact floor division)."""
    us = F.unix_micros(ts)
    step = F.lit(slide_s * 1_000_000)
    return ((us - F.pmod(us, step)) / step).cast("long")


def pane_start(idx: Column, slide_s: int) -> Column:
    return F.timestamp_micros(idx * F.lit(slide_s * 1_000_000))


def window_sums(readings: DataFrame, length="60 seconds", slide="30 seconds", keys: tuple[str, ...] = (),
                time_col: str = "event_time", parts: int | None = None) -> DataFrame:
    """Sums and counts per sliding window (and keys), from which :func:`mean_of` gives the means.

    ``parts`` is for many keys: the number of partitions their readings are dealt to.
    """
    length_s, slide_s = _seconds(length), _seconds(slide)
    rows = readings.where(F.col(time_col).isNotNull())
    if length_s % slide_s:
        w = F.window(time_col, f"{length_s} seconds", f"{slide_s} seconds")
        agg = rows.groupBy(*keys, w.alias("w")).agg(*partial_sums())
        return agg.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *[c for c in agg.columns if c not in (*keys, "w")])
    span = length_s // slide_s
    rows = rows.select(*keys, "temperature", "humidity", pane_index(F.col(time_col), slide_s).alias("pane"))
    together = list(keys)
    if parts:
        # A reading also goes to the stretch before if a window that starts there holds it.
        stretches = F.sequence(F.floor((F.col("pane") - (span - 1)) / STRETCH), F.floor(F.col("pane") / STRETCH))
        together.append("stretch")
        rows = rows.withColumn("stretch", F.explode(stretches)).repartition(parts, *together)
    panes = rows.groupBy(*together, "pane").agg(*partial_sums())
    # Each pane belongs to the windows starting at it and at the span-1 panes before.
    per_window = panes.withColumn("wpane", F.explode(F.sequence(F.col("pane") - (span - 1), F.col("pane"))))
    if parts:
        per_window = per_window.where(F.floor(F.col("wpane") / STRETCH) == F.col("stretch"))
    windows = per_window.groupBy(*together, "wpane").agg(*merge_sums())
    end = F.timestamp_micros(F.col("wpane") * F.lit(slide_s * 1_000_000) + F.lit(length_s * 1_000_000))
    return windows.select(*keys, pane_start(F.col("wpane"), slide_s).alias("window_start"), end.alias("window_end"),
                          *[c for c in windows.columns if c not in (*together, "wpane")])


def sliding_averages(readings: DataFrame, length="60 seconds", slide="30 seconds",
                     keys: tuple[str, ...] = (), time_col: str = "event_time", parts: int | None = None) -> DataFrame:
    """Mean temperature and humidity per sliding window (and optional keys).

    Only readings with a non-null event time count; every row counts, repeats
    included.  One output row per window holding at least one reading, with
    null means where a metric has no value.  Columns: ``keys``,
    ``window_start``, ``window_end``, ``t_avg``, ``h_avg``.  ``parts``: see
    :func:`window_sums`.
    """
    return window_sums(readings, length, slide, tuple(keys), time_col, parts).select(
        *keys, "window_start", "window_end", mean_of("t").alias("t_avg"), mean_of("h").alias("h_avg"))
