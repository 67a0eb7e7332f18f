"""Command line: list the jobs, or run one over a folder of tables.

    python -m saleslift list
    python -m saleslift run channel_return_report --tables /data/retail --show 10
    python -m saleslift run weekly_feature_table --tables /data/retail --write /data/out/features

``--master`` starts a local session (for example ``local[8]``); without it
the session comes from the environment (``spark-submit``).
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="saleslift")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet for each table")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--write", help="write the result as Parquet to this new folder")
    run.add_argument("--master", help="start a local session, e.g. local[8]")
    args = parser.parse_args(argv)

    from saleslift.plans import jobs

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see `python -m saleslift list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    if args.master:
        from saleslift.session import local_session

        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        spark = SparkSession.builder.getOrCreate()
    result = table[args.job](spark, args.tables)
    if args.write:
        result.write.parquet(args.write)  # fails rather than replace an existing folder
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
