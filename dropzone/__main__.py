"""Run one job: ``python -m dropzone JOB DATA_ROOT OUTPUT [--master URL]``.

The job's result is written to OUTPUT as Parquet. ``--list`` prints the job
names.
"""

from __future__ import annotations

import argparse
import sys

from dropzone.jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="dropzone", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.data_root and args.output):
        parser.error("JOB, DATA_ROOT and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    from dropzone.session import build_session

    running = SparkSession.getActiveSession()
    spark = build_session(args.master, app=f"dropzone-{args.job}")
    result = jobs[args.job](spark, args.data_root)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
    if running is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
