"""Run one job from the command line.

    python -m tideline regions.clicks_per_region /data/topics [--show 20] [--out /data/results/clicks]

The job is ``<module>.<function>`` of :mod:`tideline.plans` (or
``streaming.<module>.<function>``), called with the Spark session and the
folder holding the ``<table>.parquet`` inputs.  With ``--out`` the result is
written there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tideline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="e.g. regions.clicks_per_region or streaming.accounts.bank_balance_stream")
    parser.add_argument("base", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    package = "tideline." + module_name if module_name.startswith("streaming.") else "tideline.plans." + module_name
    job = getattr(importlib.import_module(package), function_name)
    spark = SparkSession.builder.appName(f"tideline {args.job}").getOrCreate()
    result = job(spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
