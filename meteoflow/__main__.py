"""Run one job from the command line.

    spark-submit -m meteoflow daily_district_summary /data/weather /data/out/daily
    python -m meteoflow --list

The job reads the tables under the warehouse folder and its result is written
as Parquet to the output folder (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from meteoflow.plans import jobs


def available() -> dict:
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if f.__module__ == jobs.__name__ and not n.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meteoflow", description="Run a meteoflow job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. backfill_plan")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in known or not (args.root and args.output):
        parser.error("give a known job, the input folder and the output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"meteoflow-{args.job}").getOrCreate()
    known[args.job](spark, args.root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
