"""Run one query from the command line.

    python -m scoopline <query> <source_dir> [--output PATH] [--format parquet|json|csv] [--master URL]
    python -m scoopline <card> <lake_dir> --stored [--period 2024-W19] [--segment NAME] [--shift NAME] [--year N]

Without ``--output`` the first rows are shown; with it the whole result is
written to that new folder. ``--stored`` serves a dashboard card from the tables
that the refresh jobs left in a lake folder. ``--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scoopline import jobs
from scoopline.plans.cards import CARDS, stored_card

# Parameters of the cards and their types.
FILTERS = {"period": str, "segment": str, "shift": str, "year": int, "month": int}


def query_names() -> list[str]:
    """Names of the ready-to-run queries in :mod:`scoopline.jobs`."""
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scoopline", description="Run one shop analytics query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet for the six raw tables")
    parser.add_argument("--output", help="write the full result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", help="Spark master; the session's default when omitted")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--stored", action="store_true", help="read stored tables: the folder is a lake")
    for name, kind in FILTERS.items():
        parser.add_argument(f"--{name}", type=kind, help=f"{name} to choose, for cards that have one")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(query_names()))
        return 0
    if args.query not in query_names() or not args.source_dir:
        parser.error(f"give a query ({', '.join(query_names())}) and a source folder")
    if args.stored and args.query not in CARDS:
        parser.error(f"--stored serves {', '.join(CARDS)}")
    filters = {name: getattr(args, name) for name in FILTERS if getattr(args, name) is not None}
    unknown = filters.keys() - inspect.signature(getattr(jobs, args.query)).parameters.keys()
    if unknown:
        parser.error(f"{args.query} has no {', '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    from scoopline.session import DEFAULT_CONF

    builder = SparkSession.builder.appName(f"scoopline-{args.query}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.stored:
        result = stored_card(spark, args.source_dir, args.query, **filters)
    else:
        result = getattr(jobs, args.query)(spark, args.source_dir, **filters)
    if args.output:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
