"""Run one job over a folder of tables from the command line.

    python -m telemetra list
    python -m telemetra run vehicle_performance /data/fleet /out/vehicle_performance [--format parquet]

The result is written to the output path (Parquet by default, or JSON or
CSV); an existing output is kept and the run fails, so nothing is replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from telemetra.plans import jobs

# Helpers of the job module that are not jobs over a folder of tables.
NOT_JOBS = {"raw_messages", "parsed_events", "enriched_events", "batched_events", "live_messages",
            "live_view", "tracking", "materialized", "write_history_without_copies"}


def job_names() -> list[str]:
    """Names of the jobs that take (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in NOT_JOBS:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="telemetra", description="Fleet telemetry jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder", help="folder holding the input tables")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"telemetra-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
