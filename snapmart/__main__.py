"""Command line: run a full refresh, or write one query's result.

    python -m snapmart refresh --tables /landing --out /shared/out
    python -m snapmart query backfill_summary_history --tables /landing --out /gold/summary

Exit status 0 means every stage (or the query) succeeded.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapmart")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="ingest, transform, mart, segments and summary in order")
    run.add_argument("--tables", required=True, help="folder holding the landing tables")
    run.add_argument("--out", required=True, help="output root for bronze, tables, audit and run log")
    run.add_argument("--format", default="both", choices=["json", "parquet", "both"])
    one = sub.add_parser("query", help="write one catalog query as Parquet")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"snapmart-{args.command}").getOrCreate()
    run_ts = datetime.now(timezone.utc)
    if args.command == "refresh":
        from snapmart.plans import refresh

        result = refresh.run_full_refresh(spark, args.tables, args.out, run_ts, output_format=args.format)
        result.show(truncate=False)
        return 0 if refresh.refresh_succeeded(result) else 1
    from snapmart.plans import catalog

    query = getattr(catalog, args.name, None)
    if query is None or args.name.startswith("_"):
        print(f"unknown query {args.name!r}", file=sys.stderr)
        return 2
    query(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
