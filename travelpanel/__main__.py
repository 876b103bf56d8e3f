"""Run one job from the command line.

    python -m travelpanel recovery_mart /data/raw --out /data/out/mart
    python -m travelpanel recovery_by_metro /data/raw --show 20

The job's result is written as Parquet to ``--out`` (replacing it) or shown.
Under ``spark-submit`` the job uses the submitted session; run directly with
``python`` it uses a local session.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from travelpanel.plans import (
    breaks,
    completions,
    dashboard,
    extracts,
    intervals,
    linkage,
    loads,
    mart,
    models,
    panel,
    quality,
    reports,
    revisions,
    sketches,
    vaccination,
    weather,
)
from travelpanel.session import local_session

MODULES = (loads, mart, reports, quality, vaccination, weather, extracts, models, revisions, panel, dashboard, intervals, linkage, sketches, breaks, completions)


def job_names() -> list[str]:
    """Runnable jobs and views: ``(spark, raw_dir)`` functions returning a DataFrame."""
    names = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and required == ["spark", "raw_dir"]
                and sig.return_annotation in ("DataFrame", DataFrame)
            ):
                names.append(name)
    return sorted(names)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def session() -> SparkSession:
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("travelpanel").getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="travelpanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, such as recovery_mart or recovery_by_party")
    parser.add_argument("raw_dir", nargs="?", help="folder holding the raw extracts as <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--out", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not args.job or not args.raw_dir:
        parser.error("a job name and a raw folder are needed")
    spark = session()
    result = find_job(args.job)(spark, args.raw_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
