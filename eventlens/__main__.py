"""Run one job over a folder of raw tables and write its result as Parquet.

    python -m eventlens log_peak_rate /data/raw /data/out/log_peak_rate
    python -m eventlens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys


def available_jobs() -> dict:
    from eventlens import jobs

    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "folder"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. log_peak_rate")
    parser.add_argument("folder", nargs="?", help="folder holding one Parquet table per raw input")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            print(name)
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.appName(f"eventlens-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    jobs[args.job](spark, args.folder).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
