"""Command line: run one job over a folder of exported tables and write its result.

    python -m courselens list
    python -m courselens run course_scores --data /data/exports --out /data/reports/course_scores

``--format`` chooses the output format (parquet, csv or json).  Jobs that keep
their own checkpoints and intermediate tables put them under
``spark.checkpoint.dir`` (pass it with ``--conf``).
"""

from __future__ import annotations

import argparse
import sys

from courselens.jobs import all_jobs
from courselens.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="courselens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet exports")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, extra_conf=conf)
    result = jobs[args.job](spark, args.data)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
