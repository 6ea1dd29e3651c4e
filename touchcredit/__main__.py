"""Command line: run one job over a data folder and publish its result.

    python -m touchcredit JOB DATA_DIR OUT_DIR      # writes OUT_DIR/version=<id>/ (Parquet)
    python -m touchcredit --list                    # job names

The result is published as a new complete version under OUT_DIR; earlier versions
are left in place. Spark settings come from the usual spark-submit / defaults files.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from touchcredit.plans import queries
from touchcredit.sources.sinks import replace_table


def jobs() -> dict:
    """Public job functions of ``touchcredit.plans.queries`` taking (spark, data_dir)."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="touchcredit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.data_dir and args.out_dir) or args.job not in available:
        parser.print_usage()
        return 2
    logging.basicConfig(level=logging.INFO, format="%(message)s")  # row counts of loads and builds
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"touchcredit-{args.job}").getOrCreate()
    folder, rows = replace_table(available[args.job](spark, args.data_dir), args.out_dir)
    print(f"{args.job}: {rows} rows -> {folder}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
