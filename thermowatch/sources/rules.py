"""The alert rule sheet: a small, hand-edited table of threshold bands.

The sheet is kept outside the code so that operators can change thresholds
without a redeploy.  Its cells are text (``id, humidity_min, humidity_max,
temperature_min, temperature_max, code, message``); ``-999`` marks an unused
bound.  Two loaders exist because the two alert paths read it differently:

* :func:`rules_scan` (window alerts) is strict about column names and turns
  every unusable bound into null;
* :func:`rules_scan_lenient` (per-reading alerts) defaults blank cells and
  skips rows that do not parse, reporting them.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

SHEET_COLUMNS = ["id", "humidity_min", "humidity_max", "temperature_min",
                 "temperature_max", "code", "message"]
BOUND_COLUMNS = ["humidity_min", "humidity_max", "temperature_min", "temperature_max"]
RULE_COLUMNS = ["cond_id"] + BOUND_COLUMNS + ["code", "message"]
RULE_SCHEMA = T.StructType(
    [T.StructField("cond_id", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in BOUND_COLUMNS]
    + [T.StructField("code", T.StringType()), T.StructField("message", T.StringType())])
SHEET_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SHEET_COLUMNS])

# Marker of an unused bound in the sheet.
UNUSED = -999.0

# Fallback rule of the per-reading path when no rule loads.
FALLBACK_CODE = "manual"
FALLBACK_MESSAGE = "Manual threshold alert"
FALLBACK_TEMPERATURE_MAX = 9999.0


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_rule_sheet(spark: SparkSession, path: str | None, missing_ok: bool = False) -> DataFrame:
    """Read the sheet as text cells, by column name, from CSV or Parquet.

    A CSV needs a header row; cells are never inferred.  With ``missing_ok``
    a missing sheet reads as an empty table instead of failing.
    """
    if path is None or not _exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], SHEET_SCHEMA)
        raise FileNotFoundError(f"rule sheet not found: {path}")
    if path.lower().endswith(".csv") or os.path.splitext(path)[1] == ".csv":
        sheet = (spark.read.option("header", "true").option("inferSchema", "false")
                 .option("mode", "PERMISSIVE").csv(path))
    else:
        sheet = spark.read.parquet(path)
    return sheet.select(*[F.col(c).cast("string").alias(c) for c in SHEET_COLUMNS])


def _number(cell: Column) -> Column:
    """Number written in plain or exponent notation; anything else (``nan``, ``5d``) is null."""
    text = F.trim(cell)
    number = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def rules_scan(sheet: DataFrame) -> DataFrame:
    """Typed rules for the window path; nothing is rejected.

    A bound is null (unused) when its cell is blank, not a number, or -999.
    ``code`` and ``message`` are copied unchanged.
    """
    bounds = {c: F.nullif(_number(F.col(c)), F.lit(UNUSED)) for c in BOUND_COLUMNS}
    return sheet.select(
        F.trim(F.col("id")).try_cast("int").alias("cond_id"),
        *[bounds[c].alias(c) for c in BOUND_COLUMNS],
        F.col("code"), F.col("message"))


def _blank(cell: Column) -> Column:
    return cell.isNull() | (cell == F.lit(""))


def _lenient_parse(sheet: DataFrame) -> DataFrame:
    """Sheet cells plus their lenient typed values (``__``-prefixed) and a reject flag."""
    cols = {"__cond_id": F.when(_blank(F.col("id")), F.lit(0))
            .otherwise(F.trim(F.col("id")).try_cast("int"))}
    bad = ~_blank(F.col("id")) & cols["__cond_id"].isNull()
    for c in BOUND_COLUMNS:
        cols[f"__{c}"] = F.when(_blank(F.col(c)), F.lit(UNUSED)).otherwise(_number(F.col(c)))
        bad = bad | cols[f"__{c}"].isNull()
    cols["__code"] = F.coalesce(F.col("code"), F.lit(""))
    cols["__message"] = F.coalesce(F.col("message"), F.lit(""))
    cols["__bad"] = bad
    return sheet.select(*SHEET_COLUMNS, *[v.alias(k) for k, v in cols.items()])


def rules_scan_lenient(sheet: DataFrame) -> DataFrame:
    """Typed rules for the per-reading path.

    A blank cell (null or empty) defaults: id to 0, a bound to -999 (kept as
    the unused marker), code and message to ''.  A non-blank id must be an
    integer and non-blank bounds numbers (surrounding spaces allowed); a row
    where any fails is skipped (see :func:`rejected_rules`).
    """
    parsed = _lenient_parse(sheet)
    return parsed.where(~F.col("__bad")).select(
        *[F.col(f"__{c}").alias(c) for c in RULE_COLUMNS])


def rejected_rules(sheet: DataFrame) -> DataFrame:
    """Sheet rows the lenient loader skips, as they appear in the sheet."""
    return _lenient_parse(sheet).where(F.col("__bad")).select(*SHEET_COLUMNS)


def lenient_counts(sheet: DataFrame) -> tuple[int, int]:
    """(rows the lenient loader accepts, rows it skips), in one small job."""
    row = _lenient_parse(sheet).agg(F.count_if(~F.col("__bad")).alias("ok"),
                                    F.count_if(F.col("__bad")).alias("bad")).collect()[0]
    return int(row["ok"]), int(row["bad"])


def fallback_rule(spark: SparkSession, temp_threshold: float = 40.0, hum_low: float = 20.0,
                  hum_high: float = 80.0) -> DataFrame:
    """The single manual rule used when the sheet yields no rule.

    Note the temperature band is [temp_threshold, 9999], so readings *below*
    the threshold alert under the outside test.
    """
    return spark.range(1).select(
        F.lit(0).cast("int").alias("cond_id"),
        F.lit(float(hum_low)).alias("humidity_min"),
        F.lit(float(hum_high)).alias("humidity_max"),
        F.lit(float(temp_threshold)).alias("temperature_min"),
        F.lit(FALLBACK_TEMPERATURE_MAX).alias("temperature_max"),
        F.lit(FALLBACK_CODE).alias("code"),
        F.lit(FALLBACK_MESSAGE).alias("message"))


def rules_fallback(lenient: DataFrame, temp_threshold: float = 40.0, hum_low: float = 20.0,
                   hum_high: float = 80.0, report: bool = True) -> DataFrame:
    """The lenient rules, or the manual rule when none load.

    The decision is taken once, when this is called (a job's start), by
    probing the tiny rule table for one row.
    """
    if lenient.isEmpty():
        if report:
            log.warning("no alert rule loaded; using the manual threshold rule")
        return fallback_rule(lenient.sparkSession, temp_threshold, hum_low, hum_high)
    return lenient


def report_rejected(sheet: DataFrame) -> int:
    """Log every skipped rule row, partition by partition, and return how many there are."""
    total = 0
    for total, row in enumerate(rejected_rules(sheet).toLocalIterator(), 1):
        log.warning("skipped rule row: %s", row.asDict())
    if total:
        log.warning("skipped rule rows: %d in all", total)
    return total
