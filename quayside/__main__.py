"""Run one job by name over a folder of tables.

    python -m quayside <job> <root> [--out PATH] [--show N]

``<job>`` is the name of a job function in ``quayside.plans`` (for example
``forecast_refresh`` or ``daily_order_export``) and ``<root>`` the folder holding
``<table>.parquet`` datasets. With ``--out`` the result is written there as Parquet,
replacing earlier output; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ["candidates", "forecast", "landing", "ledger", "members", "observations", "orders"]


def find_job(name: str):
    """The job function called ``name``: a public function of a plan module taking
    exactly (spark, root)."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"quayside.plans.{module_name}")
        fn = getattr(module, name, None)
        if fn is not None and inspect.isfunction(fn) and not name.startswith("_"):
            params = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
            if [p.name for p in params] == ["spark", "root"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quayside", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"quayside-{args.job}").getOrCreate()
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
