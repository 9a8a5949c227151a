"""Command-line entry point for the scheduled jobs.

Run with ``spark-submit`` (or ``python -m voltaic`` for a local session):

    python -m voltaic fetch   --urls URLS --feed FEED [--timeout 30]
    python -m voltaic ingest  --feed FEED --table TABLE --rejects REJECTS [--audit AUDIT]
    python -m voltaic process --raw RAW --out OUT [--threshold 100]
    python -m voltaic report  --table TABLE --out OUT
    python -m voltaic refresh --feed FEED --root ROOT --date YYYY-MM-DD
    python -m voltaic upsert  --feed FEED --table TABLE
    python -m voltaic history --snapshots SNAPSHOTS --out OUT

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster's configuration (including ``spark.checkpoint.dir``) applies.  Each
command prints one line describing what it stored.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltaic", description="Vehicle registry jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("fetch", help="fetch feed pages and land every response")
    p.add_argument("--urls", required=True, help="text files with one page URL a line")
    p.add_argument("--feed", required=True)
    p.add_argument("--timeout", type=float, default=30.0)
    p = sub.add_parser("ingest", help="type the landed feed into the vehicle table")
    p.add_argument("--feed", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--audit")
    p.add_argument("--allow-empty", action="store_true")
    p = sub.add_parser("process", help="count raw records above a threshold per group")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--threshold", type=int, default=100)
    p = sub.add_parser("report", help="store the preview and every chart table")
    p.add_argument("--table", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("refresh", help="load the feed as a dated snapshot and report on it")
    p.add_argument("--feed", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--date", required=True, type=dt.date.fromisoformat)
    p = sub.add_parser("upsert", help="merge accepted feed rows into the vehicle table by id")
    p.add_argument("--feed", required=True)
    p.add_argument("--table", required=True)
    p = sub.add_parser("history", help="store the version history of the dated snapshots")
    p.add_argument("--snapshots", required=True)
    p.add_argument("--out", required=True)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run one command and return a summary of what it stored."""
    from voltaic.operators.history import version_history
    from voltaic.plans.fetch import fetch_and_land
    from voltaic.plans.ingest import ingest
    from voltaic.plans.process import process
    from voltaic.plans.refresh import daily_refresh
    from voltaic.plans.report import build_report
    from voltaic.plans.upsert import feed_source_rows, upsert_feed
    from voltaic.sources.tables import read_feed_documents, read_raw_records, read_registrations, read_snapshots

    if args.command == "fetch":
        urls = spark.read.text(args.urls).select(F.trim("value").alias("source_url")).where("source_url != ''")
        statuses = fetch_and_land(urls, args.feed, args.timeout).groupBy("http_status").count().collect()
        return {"feed": args.feed, "pages": {str(r["http_status"]): r["count"] for r in statuses}}
    if args.command == "ingest":
        result = ingest(
            read_feed_documents(spark, args.feed), args.table, args.rejects, args.audit, allow_empty=args.allow_empty
        )
        return {"table": args.table, **result.metrics}
    if args.command == "process":
        stored = process(read_raw_records(spark, args.raw), args.out, args.threshold)
        return {"table": args.out, "groups": stored.count()}
    if args.command == "report":
        manifest = build_report(read_registrations(spark, args.table), args.out)
        return {"out": args.out, "tables": {r["report_name"]: r["n_rows"] for r in manifest.collect()}}
    if args.command == "refresh":
        row = daily_refresh(read_feed_documents(spark, args.feed), args.root, args.date).first()
        return {k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in row.asDict().items()}
    if args.command == "upsert":
        stored = upsert_feed(feed_source_rows(read_feed_documents(spark, args.feed)), args.table)
        return {"table": args.table, "rows": stored.count()}
    if args.command == "history":
        version_history(read_snapshots(spark, args.snapshots)).write.mode("overwrite").parquet(args.out)
        return {"table": args.out}
    raise ValueError(f"unknown command {args.command}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"voltaic-{args.command}").getOrCreate()
    print(json.dumps(run(spark, args), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
