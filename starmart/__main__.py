"""Command line: run one job over a folder of source tables.

    python -m starmart revenue_by_category /data/marketplace --show 20
    python -m starmart build_warehouse /data/marketplace
    python -m starmart seller_scorecard /data/marketplace --out /data/marts/seller_scorecard
    python -m starmart refresh_warehouse /data/delivery --csv --warehouse /data/warehouses/sales

Jobs are the functions of :mod:`starmart.jobs`. ``--out`` writes the result as
Parquet to a new folder; otherwise rows are shown. ``refresh_warehouse`` and
``update_warehouse`` work on a lasting warehouse, named by the last part of ``--warehouse``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starmart import jobs


def available_jobs() -> dict[str, object]:
    """Jobs by name: those over a folder of sources, and those that also take a lasting warehouse."""
    names = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params in (["spark", "root"], ["spark", "root", "warehouse_root", "name", "csv"]):
            names[name.removesuffix("_job")] = fn
    return names


def main(argv: list[str] | None = None) -> None:
    choices = available_jobs()
    parser = argparse.ArgumentParser(prog="starmart", description="Run a warehouse job.")
    parser.add_argument("job", choices=sorted(choices))
    parser.add_argument("source", help="folder holding the source tables as {name}.parquet, or as CSV files with --csv")
    parser.add_argument("--warehouse", help="folder of the lasting warehouse to refresh or update")
    parser.add_argument("--csv", action="store_true", help="the delivery for --warehouse consists of CSV files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = choices[args.job]
    needs_warehouse = "warehouse_root" in inspect.signature(job).parameters
    if needs_warehouse != bool(args.warehouse) or (args.csv and not args.warehouse):
        parser.error(f"{args.job} {'needs' if needs_warehouse else 'takes no'} --warehouse")
    spark = SparkSession.builder.appName(f"starmart {args.job}").getOrCreate()
    if needs_warehouse:
        root, _, name = args.warehouse.rstrip("/").rpartition("/")
        result = job(spark, args.source, root or ".", name, args.csv)
    else:
        result = job(spark, args.source)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
