"""Run a job from the command line and write its result.

    python -m gridspark list
    python -m gridspark run daily_tb_spreads --tables /data/market --out /data/out/spreads \\
        --param market=rt --param tb=2

``spark-submit`` works the same way with ``gridspark/__main__.py`` as the application file.
Parameters are passed as ``name=value`` text; numbers and ``true``/``false`` are converted.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from gridspark.plans import curation, loading, market_jobs, reports
from gridspark.streaming import jobs as streaming_jobs

MODULES = (reports, market_jobs, curation, loading, streaming_jobs)


def available_jobs() -> dict:
    """Every job of ``(spark, tables_dir, ...)`` by name; later modules do not shadow earlier ones."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables_dir"] and rest_defaulted and name not in out:
                out[name] = fn
    return out


def _value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    if low in ("none", "null"):
        return None
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="gridspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="where to write the result; shown on the console when absent")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'gridspark list'")
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    spark = SparkSession.builder.appName(f"gridspark-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.tables, **params)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
