"""Run one job from the command line and write its result as Parquet.

    python -m verdant city_summary /data/crawl/tables --out /data/reports/city_summary
    python -m verdant --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from verdant import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m verdant", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--out", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(name if not doc else f"{name}: {doc[0]}")
        return 0
    if not (args.job and args.tables_dir and args.out) or args.job not in registry:
        parser.error("give a known job, the tables folder and --out (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"verdant-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
