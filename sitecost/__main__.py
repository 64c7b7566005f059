"""Run one job over a ledger folder and write its result.

    python -m sitecost inside_report /data/ledger /data/out/inside_report \\
        --companies 44 --sites 60100,O4120

The session comes from ``SparkSession.builder.getOrCreate()``, so the usual
``spark-submit`` options and ``spark-defaults.conf`` apply. Jobs that keep
state (refresh, upsert, streams) work under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sitecost.plans import jobs, maintenance, streams
from sitecost.session import fit_partitions

MODULES = (jobs, maintenance, streams)


def available() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "path"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available()
    parser = argparse.ArgumentParser(prog="python -m sitecost", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("ledger", help="folder holding <table>.parquet for the eight ledger tables")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--companies", help="comma-separated company ids, for jobs that take them")
    parser.add_argument("--sites", help="comma-separated site codes, for jobs that take them")
    parser.add_argument(
        "--fit-partitions",
        action="store_true",
        help="size shuffle and scan partitions from the ledger's size on storage before running",
    )
    args = parser.parse_args(argv)

    fn = known[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.companies and "companies" in params:
        kwargs["companies"] = [int(c) for c in args.companies.split(",")]
    if args.sites and "sites" in params:
        kwargs["sites"] = args.sites.split(",")
    spark = SparkSession.builder.appName(f"sitecost-{args.job}").getOrCreate()
    if args.fit_partitions:
        fit_partitions(spark, args.ledger)
    fn(spark, args.ledger, **kwargs).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
