"""Run one job from the command line, e.g. under spark-submit.

    spark-submit --py-files tenderscope.zip tenderscope/__main__.py niche_report /data/procurement --out /data/niches
    python -m tenderscope ktru_monthly_stats /data/procurement --as-of 2026-03-01T00:00:00+00:00 --show 20

The job's result is written as Parquet to ``--out`` or shown on the console.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from datetime import datetime, timezone

import tenderscope.plans
import tenderscope.streaming
from tenderscope.config import DEFAULT


def available_jobs() -> dict:
    """Every public job function of ``(spark, location, s)`` in the plans and streams."""
    jobs = {}
    for pkg in (tenderscope.plans, tenderscope.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for name, fn in inspect.getmembers(mod, inspect.isfunction):
                params = list(inspect.signature(fn).parameters)
                if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "location"] \
                        and (len(params) < 3 or params[2] == "s"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tenderscope", description="Run one tenderscope job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("location", help="folder holding the <table>.parquet tables")
    parser.add_argument("--as-of", help="ISO-8601 instant replacing the default as_of (UTC without an offset)")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tenderscope-{args.job}").getOrCreate()
    settings = DEFAULT
    if args.as_of:
        as_of = datetime.fromisoformat(args.as_of)
        settings = DEFAULT.with_(as_of=as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))
    result = jobs[args.job](spark, args.location, settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
