"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m errorlens list
    python -m errorlens run coastal_error_gap /data/housing /results/coastal_gap
    python -m errorlens run model_suite_scoreboard /data/housing --show

A job is any public function of the ``errorlens.plans`` and
``errorlens.streaming`` modules taking exactly ``(spark, base_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from errorlens.plans import (audit, clustering, drivers, exploration, locations, modeling, preparation, scoring,
                             selection)
from errorlens.streaming import extract_stream, latest_sale

MODULES = (preparation, exploration, modeling, clustering, drivers, locations, selection, scoring, audit,
           extract_stream, latest_sale)


def jobs() -> dict:
    """Job name -> function, for every public (spark, base_dir) function."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="errorlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding one Parquet table per source")
    run.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    run.add_argument("--show", action="store_true", help="print the first rows instead")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m errorlens list'")
    if not args.output and not args.show:
        parser.error("give an output folder or --show")
    from pyspark.sql import SparkSession

    from errorlens.session import configure

    spark = configure(SparkSession.builder.appName(f"errorlens-{args.job}")).getOrCreate()
    result = available[args.job](spark, args.base_dir)
    if args.show:
        result.show(40, truncate=False)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
