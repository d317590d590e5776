"""Run one query or job from the command line.

    python -m tidemark sessions.session_summary /data/tables --show 20
    python -m tidemark prices.upsert_prices /data/tables --output /data/out/merged

The first argument names a function ``<module>.<function>`` in
``tidemark.plans`` or ``tidemark.streaming``; it is called with the session
and the tables folder. ``--output`` writes the result as Parquet.

Loads into standing tables also take the folder that holds them, and create
the tables the first time:

    python -m tidemark prices.load_quotes /data/arrivals --warehouse /data/warehouse
    python -m tidemark batches.load_day /data/arrivals --warehouse /data/warehouse --run-date 2024-10-10
    python -m tidemark staging.load_files /data/arrivals --warehouse /data/warehouse
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    for package in ("tidemark.plans", "tidemark.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, func):
            return getattr(mod, func)
    raise SystemExit(f"no query named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    parser.add_argument("query", help="<module>.<function>, e.g. sessions.session_summary")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None,
                        help="Spark master; by default the one spark-submit provides (local otherwise)")
    parser.add_argument("--partitions", type=int, default=200, help="spark.sql.shuffle.partitions")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    parser.add_argument("--warehouse", default=None, help="folder of the standing tables a load changes")
    parser.add_argument("--run-date", default=None, help="run date of a one-day load, yyyy-MM-dd")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    options = {"warehouse": args.warehouse, "run_date": args.run_date}
    df = resolve(args.query)(spark, args.tables, **{k: v for k, v in options.items() if v is not None})
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(df.count())


if __name__ == "__main__":
    main()
