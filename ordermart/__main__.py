"""Run one job from the command line.

    python -m ordermart JOB FOLDER [--location MART] [--output PATH] [--show N]

JOB is a function of ``ordermart.jobs`` (for example ``refresh_sales_mart``
or ``profit_by_year``), FOLDER the folder holding the feeds as Parquet
tables; ``reports_from_stored_mart`` takes the mart's location instead.
The result is shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ordermart import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] in (["spark", "folder"], ["spark", "location"])
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermart", description="Run one order-mart job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder with the feeds, or the mart's location for jobs on stored tables alone")
    parser.add_argument("--location", help="mart location for jobs that store tables")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ordermart-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    kwargs = {"location": args.location} if args.location and "location" in list(inspect.signature(fn).parameters)[2:] else {}
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
