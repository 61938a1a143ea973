"""Run one job by name: ``python -m tidewater <job> <tables_dir> [--show N] [--master URL]``.

A job name is the ``run_<name>`` function of one of the job modules, e.g.
``disease_counts``, ``ingest_users_keep_first`` or ``city_refresh_streaming``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from tidewater.plans import audit, cities, clinical, models, users
from tidewater.session import build_session
from tidewater.streaming import jobs as streaming

MODULES = [clinical, users, cities, models, audit, streaming]


def _jobs() -> dict:
    found = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                found[attr[4:]] = fn
    return found


def find_job(name: str):
    return _jobs().get(name)


def job_names() -> list[str]:
    return sorted(_jobs())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name; omit to list jobs")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if not args.job:
        print("\n".join(job_names()))
        return 0
    fn = find_job(args.job)
    if fn is None or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; jobs: {', '.join(job_names())}")
    spark = build_session(f"tidewater-{args.job}", master=args.master)
    result = fn(spark, args.tables_dir)
    # Stored passwords are never printed.
    shown = result.select(*[F.lit("***").alias(c) if c == "password" else F.col(f"`{c}`")
                            for c in result.columns])
    shown.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
