"""Command line: run one batch job over a folder of tables and write its result.

    python -m trapscore JOB TABLES OUTPUT [--format parquet|json] [--master local[*]]
    python -m trapscore --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trapscore.plans import archive, ingest


def jobs() -> dict:
    found = {}
    for module in (ingest, archive):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trapscore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables or not args.output:
        parser.error("give a known JOB, the TABLES folder and an OUTPUT folder (see --list)")
    from trapscore.session import build_session
    spark = build_session(args.master) if args.master else build_session_from_submit()
    result = registry[args.job](spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


def build_session_from_submit():
    """Session with the job defaults, leaving the master to spark-submit."""
    from pyspark.sql import SparkSession

    from trapscore.session import SESSION_DEFAULTS
    builder = SparkSession.builder.appName("trapscore")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
