"""Command-line entry for the batch jobs, for ``spark-submit`` or ``python -m quarry``.

    python -m quarry traffic-report  --lines 'logs/*.log' --out reports/traffic
    python -m quarry strict-ingest   --root /data/weblogs  --out warehouse/ingest
    python -m quarry partitioned-load --root /data/weblogs --out warehouse/requests
    python -m quarry incremental-load --root /data/weblogs --out warehouse/requests_inc
    python -m quarry catalogue-report --csv catalogue.csv  --out reports/catalogue
    python -m quarry query log_top_ips --root /data/weblogs --out results/top_ips

Sessions come from ``SparkSession.builder.getOrCreate()``, so cluster
settings are whatever ``spark-submit`` passes.  Each command prints the rows
its job returns.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.plans import (
    access_log,
    behaviour,
    log_jobs,
    track_jobs,
    track_models,
    tracks,
    traffic,
)
from quarry.sources.files import read_log_text
from quarry.sources.tables import ACCESS_LOG_SCHEMA, read_access_log, table_path

QUERY_MODULES = (access_log, traffic, behaviour, log_jobs, tracks, track_models, track_jobs)


def find_query(name: str):
    """The ``(spark, root)`` query function called ``name``."""
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and (name.startswith("log_") or name.startswith("tracks_") or name.startswith("access_")):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarry", description="Access-log and catalogue jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("traffic-report", help="five traffic reports as CSV folders from raw log text")
    p.add_argument("--lines", required=True, help="raw log text files (path or glob)")
    p.add_argument("--out", required=True)

    for name, text in (
        ("strict-ingest", "valid and rejected tables plus reports over valid lines"),
        ("partitioned-load", "parsed lines partitioned by UTC request date"),
        ("incremental-load", "load lines that arrived since the last run"),
    ):
        p = sub.add_parser(name, help=text)
        p.add_argument("--root", required=True, help="folder holding access_log.parquet")
        p.add_argument("--out", required=True)

    p = sub.add_parser("catalogue-report", help="catalogue reports; top songs as one CSV file")
    p.add_argument("--csv", required=True, help="track catalogue CSV with a header")
    p.add_argument("--out", required=True)

    p = sub.add_parser("query", help="run one named query and write its rows as Parquet")
    p.add_argument("name")
    p.add_argument("--root", required=True, help="folder holding the <table>.parquet inputs")
    p.add_argument("--out", required=True)
    return parser


def run(argv: list[str], spark: SparkSession):
    """Run one command; returns the DataFrame it reports."""
    args = build_parser().parse_args(argv)
    if args.command == "traffic-report":
        return log_jobs.report_job(read_log_text(spark, args.lines), args.out)
    if args.command == "strict-ingest":
        return log_jobs.strict_job(read_access_log(spark, args.root), args.out)
    if args.command == "partitioned-load":
        return log_jobs.partitioned_load(read_access_log(spark, args.root), args.out).groupBy("event_date").count()
    if args.command == "incremental-load":
        # Plain scan, so the run's arrival-time filter reaches the Parquet reader.
        lines = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path(args.root, "access_log"))
        appended = log_jobs.incremental_load(lines, args.out)
        return spark.createDataFrame([(appended,)], "appended_rows BIGINT")
    if args.command == "catalogue-report":
        return track_jobs.report_job(spark, args.csv, args.out)
    result = find_query(args.name)(spark, args.root)
    result.write.mode("overwrite").parquet(args.out)
    return spark.read.parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    args = sys.argv[1:] if argv is None else argv
    build_parser().parse_args(args)  # usage errors and --help before starting Spark
    spark = SparkSession.builder.appName("quarry").getOrCreate()
    run(args, spark).show(truncate=False)


if __name__ == "__main__":
    main()
