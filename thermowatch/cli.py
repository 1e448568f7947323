"""Command-line entry point: ``python -m thermowatch.cli <job> [options]``.

Batch jobs read a folder of landed tables (``sensor_messages``,
``alert_messages``, ``alert_rules``) and write Parquet; live jobs read Kafka
(``--bootstrap``) or a folder of landed message files (``--source``) and run
until stopped.  Connection secrets are passed as ``--kafka-option key=value``.
"""

from __future__ import annotations

import argparse
import signal
import threading

from thermowatch.session import build_session
from thermowatch.sources.messages import feed_topics, kafka_options, read_kafka_stream, read_message_stream
from thermowatch.sources.sinks import KafkaSink, TableSink


def _batch(args, spark) -> None:
    from thermowatch.plans import alert_jobs, monitor_jobs
    sink = TableSink(args.out)
    if args.job == "window-alerts":
        alert_jobs.run_window_alerts(spark, args.tables, sink, args.prefix)
    elif args.job == "site-window-alerts":
        alert_jobs.run_site_window_alerts(spark, args.tables, sink)
    elif args.job == "reading-alerts":
        alert_jobs.run_reading_alerts(spark, args.tables, sink, args.prefix)
    elif args.job == "decode-readings":
        monitor_jobs.run_decode_readings(spark, args.tables, f"{args.out}/readings", f"{args.out}/quarantine",
                                         args.prefix)
    elif args.job == "archive":
        monitor_jobs.run_alert_archive(spark, args.tables, args.out, args.prefix)
    elif args.job == "publish-readings":
        monitor_jobs.run_publish_readings(spark, args.tables, sink, args.prefix, args.target_prefix)
    elif args.job == "publish-rules":
        from pyspark.sql import functions as F
        from thermowatch.sources.rules import read_rule_sheet, rules_scan
        from thermowatch.streaming.arrival_windows import publish_rule_sheet
        publish_rule_sheet(rules_scan(read_rule_sheet(spark, args.rules)), F.lit(args.valid_from), args.sheets)
    elif args.job == "snapshot":
        snapshot, status = monitor_jobs.monitor_views(spark, args.tables, args.prefix, args.n)
        snapshot.write.mode("overwrite").parquet(f"{args.out}/snapshot")
        status.write.mode("overwrite").parquet(f"{args.out}/status")


def _stream_source(args, spark, topics):
    if args.bootstrap:
        extra = dict(kv.split("=", 1) for kv in args.kafka_option)
        return read_kafka_stream(spark, kafka_options(args.bootstrap, topics, args.starting_offsets, extra))
    return read_message_stream(spark, args.source, args.max_files_per_trigger)


def _sink(args):
    if args.bootstrap and not args.out:
        return KafkaSink(args.bootstrap, dict(kv.split("=", 1) for kv in args.kafka_option))
    return TableSink(args.out)


def _live(args, spark) -> None:
    from thermowatch.streaming import runner
    topics = feed_topics(args.prefix)
    if args.job == "live-site-window-alerts":
        if args.bootstrap:
            extra = dict(kv.split("=", 1) for kv in args.kafka_option)
            stream = read_kafka_stream(spark, kafka_options(args.bootstrap, None, args.starting_offsets, extra,
                                                            pattern=".*_building_sensors"))
        else:
            stream = read_message_stream(spark, args.source, args.max_files_per_trigger)
        qs = [runner.start_site_window_alerts(spark, stream, args.rules, _sink(args), args.checkpoint, args.trigger)]
    elif args.job == "live-window-alerts":
        qs = [runner.start_window_alerts(spark, _stream_source(args, spark, [topics["raw"]]), args.rules,
                                         _sink(args), args.prefix, args.checkpoint, args.trigger)]
    elif args.job == "live-dated-window-alerts":
        qs = [runner.start_dated_window_alerts(spark, _stream_source(args, spark, [topics["raw"]]), args.sheets,
                                               _sink(args), args.prefix, args.checkpoint, args.trigger)]
    elif args.job == "live-reading-alerts":
        qs = [runner.start_reading_alerts(spark, _stream_source(args, spark, [topics["raw"]]), args.rules,
                                          _sink(args), args.prefix, args.checkpoint, args.trigger)]
    elif args.job == "live-archive":
        alert_topics = [topics["temp_alerts"], topics["hum_alerts"], topics["spark_alerts"]]
        qs = [runner.start_alert_archive(spark, _stream_source(args, spark, alert_topics), TableSink(args.out),
                                         args.prefix, args.checkpoint, args.trigger)]
    else:
        qs = runner.start_monitor(spark, _stream_source(args, spark, list(topics.values())), args.out,
                                  args.prefix, args.n, args.checkpoint, args.trigger)
    stop = threading.Event()
    signal.signal(signal.SIGTERM, lambda *_: stop.set())
    signal.signal(signal.SIGINT, lambda *_: stop.set())
    runner.run_until_stopped(qs, stop)


BATCH = ["window-alerts", "site-window-alerts", "reading-alerts", "decode-readings", "archive",
         "publish-readings", "publish-rules", "snapshot"]
LIVE = ["live-window-alerts", "live-dated-window-alerts", "live-site-window-alerts", "live-reading-alerts",
        "live-archive", "live-monitor"]


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="thermowatch", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=BATCH + LIVE)
    p.add_argument("--prefix", default="campus", help="site prefix of the topics")
    p.add_argument("--tables", help="folder of landed tables (batch jobs)")
    p.add_argument("--out", help="output folder (tables) for the job")
    p.add_argument("--rules", help="rule sheet, CSV with a header row or Parquet (live alert jobs)")
    p.add_argument("--sheets", help="folder of dated rule sheets (publish-rules, live-dated-window-alerts)")
    p.add_argument("--valid-from", help="UTC time from which a published rule sheet holds (publish-rules)")
    p.add_argument("--n", type=int, default=15, help="messages per feed in latest-N views")
    p.add_argument("--target-prefix", default="replay", help="site prefix to publish readings under")
    p.add_argument("--bootstrap", help="Kafka bootstrap servers (live jobs)")
    p.add_argument("--kafka-option", action="append", default=[], help="extra kafka.* option, key=value")
    p.add_argument("--starting-offsets", default="earliest", choices=["earliest", "latest"])
    p.add_argument("--source", help="folder of landed message files to stream (live jobs without Kafka)")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--checkpoint", help="checkpoint folder (default: per job and site under spark.checkpoint.dir)")
    p.add_argument("--trigger", default="30 seconds", help="micro-batch interval, or available_now")
    p.add_argument("--rocksdb-state", action="store_true", help="keep streaming state in RocksDB (large fleets)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"thermowatch-{args.job}", rocksdb_state=args.rocksdb_state)
    if args.job in BATCH:
        _batch(args, spark)
    else:
        _live(args, spark)


if __name__ == "__main__":
    main()
