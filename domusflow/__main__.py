"""Command line: run the daily refresh or any job on a feed root.

    spark-submit -m domusflow refresh <feed_root> <warehouse_root> [--as-of YYYY-MM-DD]
    spark-submit -m domusflow job <name> <feed_root> [--show N]

``refresh`` exits with status 1 after writing when a silver assertion fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from domusflow import jobs
from domusflow.plans.refresh import RefreshFailed, run_refresh
from domusflow.settings import as_of_date


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="domusflow")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="ingest, rebuild silver and gold, check silver")
    refresh.add_argument("feed_root")
    refresh.add_argument("warehouse_root")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat)
    job = sub.add_parser("job", help="run one job and print its result")
    job.add_argument("name")
    job.add_argument("feed_root")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"domusflow-{args.command}").getOrCreate()
    if args.command == "refresh":
        try:
            result = run_refresh(spark, args.feed_root, args.warehouse_root,
                                 args.as_of or as_of_date(spark))
        except RefreshFailed as failed:
            print(f"refresh failed: {failed}", file=sys.stderr)
            return 1
        result.report.show(30, truncate=False)
        return 0
    getattr(jobs, args.name)(spark, args.feed_root).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
