"""Run one job from the command line.

    python -m shoplake category_revenue /data/feeds --out /data/reports/category_revenue
    python -m shoplake --list

Without ``--out`` the first rows are printed. The session comes from the
environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shoplake.plans import history, ledger, mining, payloads, reports, runs, star
from shoplake.streaming import jobs as streaming

MODULES = [star, history, reports, ledger, runs, payloads, mining, streaming]


def available_jobs() -> dict:
    """Every public job of the plan modules that needs only ``(spark, source_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed == ["spark", "source_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplake", description="Run one shoplake job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. category_revenue")
    parser.add_argument("source_dir", nargs="?", help="folder holding the feed tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    spark = SparkSession.builder.appName(f"shoplake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
