"""Run one job from the command line.

    python -m shiprisk list
    python -m shiprisk bucket_stats /data/raw --show 20
    python -m shiprisk fact_build /data/raw --output /lake/reports/fact
    python -m shiprisk daily_refresh /data/raw --set as_of=2025-07-31 --set out_dir=/lake/state \\
        --set warehouse=/lake/warehouse

A job reads the raw tables (locations, routes, weather_responses, shipments)
from the given folder.  The result is shown, or published as a new Parquet
version under ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shiprisk.plans import analysis, backfill, forecasts, ingest, modeling, planning, publish, quality, refresh, scoring, validation
from shiprisk.session import build_session
from shiprisk.sources import datasets
from shiprisk.sources.warehouse import LakeWarehouse
from shiprisk.streaming import jobs as streams

MODULES = (scoring, forecasts, backfill, validation, analysis, quality, ingest, modeling, planning, publish, refresh, streams)


def available_jobs() -> dict:
    """Job name -> function of (spark, tables_dir, ...)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_have_defaults:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shiprisk", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder with the raw tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", default=None, help="publish the result as Parquet here")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="argument of the job, e.g. as_of=2025-07-31 or out_dir=/lake/state")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error("unknown job or missing tables folder; see 'python -m shiprisk list'")
    spark = build_session(master=args.master)
    given = dict(pair.split("=", 1) for pair in args.set)
    if unknown := set(given) - set(inspect.signature(jobs[args.job]).parameters):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if "warehouse" in given:
        given["warehouse"] = LakeWarehouse(spark, given["warehouse"])
    result = jobs[args.job](spark, args.tables_dir, **given)
    if args.output:
        print(datasets.publish(result, args.output))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
