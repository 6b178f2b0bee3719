"""Command line: run a load or a refresh against a landing folder and a lake root.

    python -m screenlake load --job-type prime --landing /landing --lake /lake
    python -m screenlake load --landing /landing --lake /lake          # incremental (the default)
    python -m screenlake refresh --lake /lake

A job type that lower-cases to exactly ``prime`` runs the full load; any
other value, empty or missing included, runs the incremental load.  Each
command prints the stored datasets with their row counts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from screenlake.functions.rules import DEFAULT_AS_OF
from screenlake.plans import loads


def load_mode_of(job_type: str | None) -> str:
    """'full' or 'incremental', by the same rule as :func:`screenlake.plans.loads.load_mode`."""
    return "full" if job_type is not None and job_type.lower() == loads.FULL_LOAD_MODE else "incremental"


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    parser = argparse.ArgumentParser(prog="python -m screenlake")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("load", help="full or incremental load, then silver and gold")
    load.add_argument("--job-type", default=None)
    load.add_argument("--landing", required=True)
    load.add_argument("--lake", required=True)
    refresh = commands.add_parser("refresh", help="rebuild silver and gold from stored bronze")
    refresh.add_argument("--lake", required=True)
    for sub in (load, refresh):
        sub.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT_AS_OF)
        sub.add_argument("--catalog", default=None, help="also register tables as <catalog>_<layer>.<name>")
    args = parser.parse_args(argv)
    if args.command == "refresh":
        return loads.refresh(spark, loads.LakeStore(spark, args.lake), args.as_of, args.catalog)
    if load_mode_of(args.job_type) == "full":
        return loads.full_load(spark, args.landing, args.lake, args.as_of, args.catalog)
    return loads.incremental_load(spark, args.landing, args.lake, args.as_of, catalog=args.catalog)


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("screenlake").getOrCreate()
    run(spark, sys.argv[1:] if argv is None else argv).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
