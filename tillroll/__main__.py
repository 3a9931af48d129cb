"""Run one analysis over a data set from the command line.

    python -m tillroll list
    python -m tillroll run monthly_closing_balance /data/bank --out /shared/results
    python -m tillroll run top_selling_item /data/restaurant --show 10

``run`` publishes the result as a new version of ``<out>/<query>`` (see
``tillroll.sources.tables``) or prints the first rows.  Without ``--master`` the session
comes from the environment (for example ``spark-submit``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tillroll import queries
from tillroll.session import RECOMMENDED_CONF
from tillroll.sources.tables import write_version


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--out", help="folder to publish the result table under")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    names = available()
    if args.command == "list":
        for name in sorted(names):
            doc = " ".join((inspect.getdoc(names[name]) or "").split("\n\n")[0].split())
            print(name if not doc else f"{name}: {doc}")
        return 0
    if args.query not in names:
        print(f"unknown query {args.query!r}; try: python -m tillroll list", file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"tillroll-{args.query}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = names[args.query](spark, args.data_dir)
    if args.out:
        print(write_version(result, f"{args.out.rstrip('/')}/{args.query}"))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
