"""Run one job of the lake from the command line.

    python -m reviewlake JOB TABLES_DIR [--output PATH] [--show N]
    python -m reviewlake --list

JOB is the name of a function in `reviewlake.jobs` taking (spark, tables_dir).
With --output the result is written as Parquet (replacing PATH); otherwise its
first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs import catalog, feed, gold, history, model, repair, streams, topic, trends

JOB_MODULES = (catalog, history, feed, topic, gold, streams, model, trends, repair)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "tables"]:
                    jobs[name] = function
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reviewlake", description="Run one job of the review lake.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:28s} {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"reviewlake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
