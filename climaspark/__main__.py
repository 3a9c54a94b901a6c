"""Command line: run one job over a folder of delivered tables.

    python -m climaspark yearly_extremes /data/weather --show 20
    spark-submit --py-files climaspark.zip climaspark/__main__.py station_monthly_mean /data/weather \
        --output /data/reports/means

``--output`` writes the result as Parquet (failing if the folder exists); otherwise the
first ``--show`` rows are printed. Jobs that write their own outputs put them under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from climaspark.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="climaspark", description="Run a climaspark job.")
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet for each delivered table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"climaspark-{args.job}").getOrCreate()
    result = names[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
