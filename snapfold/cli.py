"""Command line for the daily run.

    python -m snapfold.cli daily-run --bronze PATH --rules PATH --out PATH [--now ISO] [--master URL]

Exits 1 when a data test fails or bronze is older than the error
threshold; the tables are written either way.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from snapfold.plans import pipeline
from snapfold.session import build_session, prepare
from snapfold.sources.seed import read_seed_csv, seed_lookup
from snapfold.sources.tables import read_bronze


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapfold")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="stage, update history and facts, publish, test")
    run.add_argument("--bronze", required=True, help="bronze Parquet table")
    run.add_argument("--rules", required=True, help="district keyword seed (.csv or Parquet)")
    run.add_argument("--out", required=True, help="output folder for models and reports")
    run.add_argument("--now", help="report instant, ISO 8601 UTC (default: now)")
    run.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else prepare(build_session())
    rules = (read_seed_csv(spark, args.rules) if args.rules.endswith(".csv")
             else seed_lookup(spark.read.parquet(args.rules)))
    now = (dt.datetime.fromisoformat(args.now.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
           .replace(tzinfo=None) if args.now else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    result = pipeline.daily_model_run(spark, read_bronze(spark, args.bronze), rules, args.out, now)
    for table, rows in result.counts.items():
        print(f"{table}\t{rows}")
    print(f"failed_tests\t{result.failed_tests}\nfreshness\t{result.freshness}")
    return 0 if result.ok else 1


if __name__ == "__main__":
    sys.exit(main())
