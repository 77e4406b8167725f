"""Run one job from the command line and save its result as Parquet.

    python -m podium --list
    python -m podium JOB TABLES_DIR OUTPUT_DIR
    python -m podium population_vs_performance TABLES_DIR OUTPUT_DIR --population PATH

``spark-submit`` works the same way with the package shipped to the cluster.
The output folder must not exist yet: nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from podium.plans import jobs


# Extra inputs a job may take after (spark, tables_dir), each read as Parquet
# from the path given by the option of the same name.
EXTRA_INPUTS = ("population",)


def available_jobs() -> dict:
    """Public job functions of :mod:`podium.plans.jobs` taking (spark,
    tables_dir) and possibly extra inputs from :data:`EXTRA_INPUTS`."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"] and all(p in EXTRA_INPUTS for p in params[2:]):
            found[name] = fn
    return found


def extra_inputs(fn) -> list[str]:
    """The extra inputs a job takes, in order."""
    return list(inspect.signature(fn).parameters)[2:]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m podium", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--population", help="Parquet path of (region, population) rows, for jobs that need it")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            needs = "".join(f" --{e} PATH" for e in extra_inputs(registry[name]))
            print(f"{name:35s} {doc[0] if doc else ''}{needs}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    job = registry[args.job]
    missing = [e for e in extra_inputs(job) if not getattr(args, e)]
    if missing:
        parser.error(f"{args.job} needs " + ", ".join(f"--{e}" for e in missing))

    spark = SparkSession.builder.appName(f"podium {args.job}").getOrCreate()
    extras = [spark.read.parquet(getattr(args, e)) for e in extra_inputs(job)]
    result: DataFrame = job(spark, args.tables_dir, *extras)
    result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
