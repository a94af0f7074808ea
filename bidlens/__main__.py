"""Run one job from the command line.

    python -m bidlens JOB FOLDER [--out PATH] [--show N]

JOB is a job function of ``(spark, folder)`` from one of the plans modules,
for example ``report_location`` or ``ingest_coercion_audit``; FOLDER is a
table folder. The result is written as Parquet to ``--out`` (a new folder;
an existing one is never replaced), or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = [
    "reports", "exports", "dictionary", "ingest", "upserts", "rankings", "devices",
    "identity", "propensity", "steps", "rates", "audiences", "bidding", "traffic",
]


def find_job(name: str):
    """The job function called ``name`` in the plans modules."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"bidlens.plans.{module_name}")
        job = getattr(module, name, None)
        if inspect.isfunction(job) and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m bidlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"bidlens {args.job}").getOrCreate()
    result: DataFrame = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
