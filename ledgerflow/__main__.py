"""Run one named job from the command line.

    spark-submit -m ledgerflow <job> <tables_dir> [--out PATH] [--format parquet|csv|json]
    python -m ledgerflow <job> <tables_dir> --show 20

``--set NAME=VALUE`` passes a job's own parameters: ``text`` (SQL) for the
query jobs, ``date_from``, ``date_to``, ``category`` and ``type`` for listings.

Without ``--out`` the result is printed (``--show`` rows).  With ``--out``
it is written to PATH in the given format (a new folder; an existing path is
an error).  ``python -m ledgerflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerflow import jobs
from ledgerflow.operators.search import TransactionFilter
from ledgerflow.sinks import export

NOT_JOBS = {"fetch_feed_run", "transactions", "accounts", "warehouse", "register_cleansed_views"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in NOT_JOBS:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run a named ledgerflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.tables_dir:
        parser.error(f"give a job ({', '.join(names)}) and a tables folder")
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    job, given = getattr(jobs, args.job), dict(pair.split("=", 1) for pair in args.set)
    if given and "filters" in inspect.signature(job).parameters:
        given = {"filters": TransactionFilter(**given)}
    result = job(spark, args.tables_dir, **given)
    if args.out is None:
        result.show(args.show, truncate=False)
    elif args.format == "parquet":
        result.write.mode("errorifexists").parquet(args.out)
    elif args.format == "csv":
        export.write_csv(result, args.out)
    else:
        export.write_json_lines(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
