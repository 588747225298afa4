"""Command line: python -m recurra refresh SOURCE_DIR WAREHOUSE [--csv] [--strict] [--as-of YYYY-MM-DD] [--run-id ID]

Runs the daily full refresh over Parquet extracts, or over CSV files with --csv. With --strict, failed
checks stop the run before cleaning and the exit status is 1."""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from recurra.context import RunContext
from recurra.plans.quality import QualityGateError
from recurra.plans.refresh import daily_full_refresh
from recurra.session import configure
from recurra.sources import land_csv


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="recurra")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="load bronze, gate, rebuild silver and gold")
    r.add_argument("source_dir")
    r.add_argument("warehouse")
    r.add_argument("--as-of", type=dt.date.fromisoformat)
    r.add_argument("--run-id")
    r.add_argument("--csv", action="store_true", help="SOURCE_DIR holds CSV files")
    r.add_argument("--strict", action="store_true", help="stop before cleaning when a check fails")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName("recurra-refresh").getOrCreate())
    ctx = RunContext.today(args.run_id)
    if args.as_of:
        ctx = RunContext(as_of=args.as_of, now=ctx.now, run_id=ctx.run_id)
    source = land_csv(spark, args.source_dir, f"{args.warehouse.rstrip('/')}/landing") if args.csv else args.source_dir
    try:
        result = daily_full_refresh(spark, source, args.warehouse, ctx, args.strict)
    except QualityGateError as failed:
        print(failed, file=sys.stderr)
        return 1
    result.tables.show(truncate=False)
    result.gate.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
