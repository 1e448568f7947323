"""Physical plans: pushdown, broadcast rules, no shuffle of readings, no Python UDFs."""

import contextlib
import io

from conftest import data_dir
from thermowatch.plans import alert_jobs as AJ
from thermowatch.plans import monitor_jobs as MJ


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_alerts_plan(spark):
    p = _plan(AJ.window_alerts(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in p and "BroadcastNestedLoopJoin" in p
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,campus_building_sensors)]" in p
    assert p.count("from_json(StructField(r,ArrayType") == 1 and p.count("from_json") == 2  # second: only for texts with "]"
    assert "partial_" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_reading_alerts_do_not_shuffle_readings(spark):
    p = _plan(AJ.reading_alerts(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in p
    assert "hashpartitioning" not in p
    assert "PythonUDF" not in p


def _formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark):
    text = _formatted(AJ.window_alerts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<topic:string,value:binary>" in text


def test_latest_per_feed_limits_before_shuffle(spark):
    p = _plan(MJ.latest_per_feed(spark, data_dir("sf0.001")))
    assert p.count("WindowGroupLimit") >= 2


def test_only_inputs_of_few_splits_are_dealt_out(spark):
    from thermowatch.plans.tables import spread
    cores = spark.sparkContext.defaultParallelism
    few, many = (spark.range(0, 100, 1, n) for n in (cores // 2, cores // 2 + 1))
    assert "RoundRobinPartitioning" in _plan(spread(few)) and "Exchange" not in _plan(spread(many))
