"""Run one job from the command line and write its result.

    python -m caregrid JOB RAW_DIR --out OUT_DIR [--format parquet|json|csv]
                       [--param NAME=VALUE ...]

``JOB`` is any job of ``caregrid.plans.jobs`` (``--list`` prints them);
``RAW_DIR`` holds one ``<table>.parquet`` per raw export.  The result is
written by the executors to ``OUT_DIR``; without ``--out`` the first rows
are shown instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from caregrid.plans import jobs

_HELPERS = {"raw", "patients", "conditions", "encounters", "allergies", "medications", "procedures",
            "load_table", "cleaned"}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
        and not name.startswith("_") and name not in _HELPERS
    )


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m caregrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.raw_dir:
        parser.error(f"unknown job {args.job!r} or missing RAW_DIR; see --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"caregrid {args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.raw_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
