"""Command line: ``python -m keyline <job> --tables DIR --out DIR`` runs batch jobs and writes their outputs."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keyline.catalog import JOBS, run_job
from keyline.session import set_default_session_options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyline", description=__doc__)
    parser.add_argument("jobs", nargs="+", help=f"job names, or 'all': {', '.join(sorted(JOBS))}")
    parser.add_argument("--tables", required=True, help="folder holding the log tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="folder for the outputs, one sub-folder per job")
    args = parser.parse_args(argv)
    names = sorted(JOBS) if args.jobs == ["all"] else args.jobs
    unknown = [n for n in names if n not in JOBS]
    if unknown:
        parser.error(f"unknown jobs: {', '.join(unknown)}")
    spark = SparkSession.builder.appName("keyline").getOrCreate()
    set_default_session_options(spark)
    for name in names:
        job = JOBS[name]
        run_job(job, spark, args.tables, f"{args.out.rstrip('/')}/{name}")
        print(f"wrote {name}")


if __name__ == "__main__":
    main()
