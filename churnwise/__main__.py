"""Command line: ``python -m churnwise run --source DIR --warehouse DIR --export DIR``.

Runs the daily warehouse job on a Spark session built by ``spark-submit`` (or a
local one) and prints every table's row count.
"""

from __future__ import annotations

import argparse
import datetime as dt

from churnwise.plans.settings import RunSettings
from churnwise.plans.warehouse_run import run_warehouse
from churnwise.session import cluster_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="churnwise")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="load, ingest, rebuild and export the warehouse")
    run.add_argument("--source", required=True, help="folder with the source tables")
    run.add_argument("--warehouse", required=True, help="warehouse root folder")
    run.add_argument("--export", required=True, help="folder for the CSV marts")
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    run.add_argument("--run-at", type=dt.datetime.fromisoformat, default=None)
    run.add_argument("--pipeline", default="generate")
    run.add_argument("--lookback-days", type=int, default=7)
    run.add_argument("--days-back", type=int, default=90)
    run.add_argument("--extract-csv", help="headed CSV extract to load instead of the source folder's table")
    run.add_argument("--force-reload", action="store_true", help="empty the raw tables and load them anew")
    run.add_argument("--user-daily", action="store_true", help="export the user-day panel too")
    run.add_argument("--user-daily-limit", type=int, default=None, help="rows of the panel to export")
    args = parser.parse_args(argv)
    as_of = args.as_of or dt.date.today()
    run_at = args.run_at or dt.datetime.combine(as_of, dt.time(23, 0))
    settings = RunSettings(as_of=as_of, run_at=run_at, loaded_at=run_at, pipeline=args.pipeline,
                           lookback_days=args.lookback_days, days_back=args.days_back)
    spark = cluster_session()
    report = run_warehouse(spark, args.source, args.warehouse, args.export, settings, args.extract_csv,
                           args.force_reload, args.user_daily, args.user_daily_limit)
    for row in report.collect():
        print(f"{row['table_name']}\t{row['row_count']}")


if __name__ == "__main__":
    main()
