"""Run one job from the command line, for example under spark-submit.

    spark-submit --py-files wayfarer.zip wayfarer/cli.py clean_reservations /data \\
        --store /lake/cleaned --years 2017 2018
    python -m wayfarer.cli distance_by_customer_state /data --out /lake/reports/by_state

The job is looked up by name in the yearly, analyses and quality modules and
called with the data folder and the options it accepts. Its result is
written to ``--out`` as Parquet when given, else a sample is shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from wayfarer.plans import analyses, inputs, quality, yearly


def jobs() -> dict:
    found = {}
    for module in (yearly, analyses, quality):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and inspect.signature(fn).return_annotation == "DataFrame"
                and [q.name for q in params[:2]] == ["spark", "folder"]
                and all(q.default is not inspect.Parameter.empty for q in params[2:])
            )
            if runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    table = jobs()
    p = argparse.ArgumentParser(description="Run one reservation analysis job.")
    p.add_argument("job", choices=sorted(table))
    p.add_argument("folder", help="folder holding the input Parquet tables")
    p.add_argument("--years", type=int, nargs="*", help="export years to run (default all)")
    p.add_argument("--store", help="where a storing job keeps its table")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--cleaned-store", help="read the folder's cleaned reservations from this stored table")
    args = p.parse_args(argv)
    fn = table[args.job]
    options = {k: v for k, v in (("years", args.years), ("store", args.store)) if v is not None}
    for name in options.keys() - inspect.signature(fn).parameters.keys():
        p.error(f"{args.job} takes no --{name}")

    spark = SparkSession.builder.appName(f"wayfarer-{args.job}").getOrCreate()
    if args.cleaned_store:
        inputs.use_cleaned_store(spark, args.folder, args.cleaned_store)
    result = fn(spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
