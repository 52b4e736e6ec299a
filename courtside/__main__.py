"""Run one job from the command line, for scheduling with spark-submit.

    spark-submit --py-files courtside.zip -m courtside season_standings /data/league \\
        --out /results/season_standings

Without ``--out`` the first rows are printed. ``--list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from courtside.jobs import analyses, checks, reports, star, streams

JOB_MODULES = (analyses, checks, reports, star, streams)


def available_jobs() -> dict:
    """Every public job function of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                if name not in ("analysis_suite", "derby_url", "job_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtside", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"choose a job with --list and give a tables folder (got {args.job!r})")
    spark = SparkSession.builder.appName(f"courtside {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
