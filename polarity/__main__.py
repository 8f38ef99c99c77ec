"""Run one job from the command line and write its result as Parquet.

    spark-submit -m polarity write_back_results /data/sentiment /data/out/merged
    python -m polarity --list

The job's DataFrame is written with Spark (overwriting the output folder);
nothing is collected to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from polarity.plans import events, ingest, monitoring, recovery, review, streams, training, write_back

MODULES = (training, ingest, write_back, events, streams, recovery, monitoring, review)
HELPERS = {"prepared_split", "training_docs", "trained_model", "vocabulary_frame", "hold_out_predictions",
           "merged_messages", "saved_model"}


def jobs() -> dict:
    """Every job of ``polarity.plans`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="polarity", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("output", nargs="?", help="output folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, the tables folder and an output folder")
    builder = SparkSession.builder.appName(f"polarity-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
