"""Run one job over a data folder from the command line.

    python -m wardlens top_conditions /data/service --show 20
    python -m wardlens estimate_costs /data/service --out /shared/estimates --format parquet
    python -m wardlens --list

The session comes from the environment (``spark-submit`` settings on a
cluster, a local session otherwise).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import history, ingest, live, nightly, publishing, reports, streams, training

MODULES = (reports, history, live, ingest, publishing, streams, training, nightly)


def jobs() -> dict:
    """Every public ``job(spark, data_dir, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "base_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and rest_optional and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="wardlens", description="Run a wardlens job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the service's Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result to this path instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on for this run")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    builder = SparkSession.builder.appName(f"wardlens-{args.job}").config("spark.ui.enabled", str(args.ui).lower())
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
