"""Command-line launcher for the scheduled jobs, for ``spark-submit``.

    spark-submit veeduria/__main__.py weekly   --exports DIR --lake DIR [--as-of YYYY-MM-DD]
    spark-submit veeduria/__main__.py rescreen --exports DIR --lake DIR --alerts DIR --day YYYY-MM-DD
    spark-submit veeduria/__main__.py ingest   --landing DIR --out DIR --checkpoint DIR [--continuous]
    spark-submit veeduria/__main__.py alerts   --landing DIR --lake DIR --out DIR --checkpoint DIR [--continuous]
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys


def main(argv=None) -> None:
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from pyspark.sql import SparkSession

    from veeduria.plans import jobs
    from veeduria.queries import today
    from veeduria.sources import lake
    from veeduria.sources.exports import read_export
    from veeduria.streaming import events as ev

    parser = argparse.ArgumentParser(prog="veeduria")
    sub = parser.add_subparsers(dest="job", required=True)
    weekly = sub.add_parser("weekly", help="snapshots, indicators, results and publishing for one date")
    weekly.add_argument("--exports", required=True)
    weekly.add_argument("--lake", required=True)
    weekly.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    rescreen = sub.add_parser("rescreen", help="recompute one day's alerts against the newest snapshots")
    rescreen.add_argument("--exports", required=True)
    rescreen.add_argument("--lake", required=True)
    rescreen.add_argument("--alerts", required=True)
    rescreen.add_argument("--day", type=dt.date.fromisoformat, required=True)
    for name, text in [("ingest", "landed events to typed Parquet"), ("alerts", "eight alert rules over the stream")]:
        p = sub.add_parser(name, help=text)
        p.add_argument("--landing", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--continuous", action="store_true")
        p.add_argument("--interval", default="30 seconds")
        if name == "alerts":
            p.add_argument("--lake", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"veeduria-{args.job}").getOrCreate()
    if args.job == "weekly":
        jobs.weekly_run(spark, args.exports, args.lake, args.as_of or today()).show(truncate=False)
    elif args.job == "rescreen":
        events = read_export(spark, args.exports, "eventos_contrato")
        print(jobs.rescreen_day(spark, events, args.lake, args.day, args.alerts).count(), "alert rows")
    else:
        stream = ev.read_event_stream(spark, args.landing, "json")
        once = not args.continuous
        if args.job == "ingest":
            query = ev.start_ingest(stream, args.out, args.checkpoint, once, args.interval)
        else:
            registries = lake.latest_snapshots(spark, args.lake, jobs.ALERT_REGISTRIES)
            query = ev.start_alerts(stream, registries, args.out, args.checkpoint, once, args.interval)
        ev.run_to_end(query)


if __name__ == "__main__":
    main()
