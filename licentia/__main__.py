"""Run one registry job from the command line.

    python -m licentia JOB SOURCE_DIR [--master local[*]] [--output PATH] [--show N]

JOB is any function of ``licentia.jobs`` taking (spark, source_dir), for
example ``build_registry`` or ``license_counts_by_state``. The result is
shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from licentia import jobs
from licentia.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
            and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)}


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="licentia", description="Run a license-registry job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", help="folder holding the raw tables as Parquet")
    parser.add_argument("--master", default=None, help="Spark master; omit on a cluster")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = known[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
