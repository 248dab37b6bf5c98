"""Run one job from the command line (or through ``spark-submit``).

    python -m churnhouse customer_report /data/extracts
    python -m churnhouse load_raw_extracts /data/exports --format csv
    python -m churnhouse warehouse_full_refresh /data/extracts
    python -m churnhouse churn_by_loss_month /data/extracts --output /data/reports/loss_month

Without ``--output`` the first rows are printed; with it the result is
written as Parquet, replacing what was there.
"""

from __future__ import annotations

import argparse
import inspect

from churnhouse import jobs
from churnhouse.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "layers"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnhouse", description="Run one churnhouse job.")
    parser.add_argument("job", choices=job_names(), metavar="job", help="job name, for example customer_report")
    parser.add_argument("source_dir", help="folder holding the six extracts as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet", help="form of the extracts that load_raw_extracts lands"
    )
    args = parser.parse_args(argv)
    if args.format != "parquet" and args.job != "load_raw_extracts":
        parser.error("only load_raw_extracts reads CSV; other jobs read Parquet extracts")

    spark = build_session(f"churnhouse-{args.job}")
    options = {"fmt": args.format} if args.job == "load_raw_extracts" else {}
    result = getattr(jobs, args.job)(spark, args.source_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
