"""Command line: run one job over a data folder and show its result.

    python -m terralens <job> <data_dir> [--rows N] [--master local[8]]
    python -m terralens --sql "SELECT region, count(*) FROM countries GROUP BY region" <data_dir>
    python -m terralens --list

``data_dir`` holds the landed tables as ``<table>.parquet``. Jobs that write
(loads, streams) store into the session's warehouse and checkpoint folders.
"""

from __future__ import annotations

import argparse
import inspect

from terralens import jobs
from terralens.session import build_session


def available_jobs() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__ and name != "register_views"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="terralens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with the landed tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--sql", default=None,
                        help="run a SQL query over the tables of data_dir (given as the only argument)")
    args = parser.parse_args(argv)
    if args.sql:
        data_dir = args.data_dir or args.job
        if not data_dir:
            parser.error("--sql needs a data_dir")
        spark = build_session(master=args.master)
        jobs.register_views(spark, data_dir)
        spark.sql(args.sql).show(args.rows, truncate=60)
        spark.stop()
        return
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(name)
        return
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = build_session(master=args.master)
    found[args.job](spark, args.data_dir).show(args.rows, truncate=60)
    spark.stop()


if __name__ == "__main__":
    main()
