"""Run one job from the command line and save or show its result.

    python -m blotter months.top_months_per_year --tables /data/warehouse --output /data/out/top_months
    python -m blotter stations.division_distance_summary --tables /data/warehouse --show 30

    python -m blotter ingest.ingest_csv_exports --set exports='{"2020_on": "/data/2020.csv"}' --set output=/data/warehouse
    python -m blotter streaming.feed.run_feed_ingest --set incoming=/data/in --set output=/data/reports --set checkpoint=/data/state

The job is ``<module>.<function>`` of ``blotter.plans``, or of
``blotter.streaming`` after ``streaming.``. It receives the session, the
warehouse folder if ``--tables`` names one, and every ``--set`` argument by name. The
result is written as Parquet (or CSV with ``--format csv``) to ``--output``,
or printed. Streaming jobs write by themselves and return nothing.
"""

from __future__ import annotations

import argparse
import importlib
import json

from blotter.session import build_session


def _argument(text: str) -> tuple[str, object]:
    """Name and value of ``name=value``; the value is read as JSON where it is a list, an object or a number."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m blotter", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job as <module>.<function>, e.g. months.top_months_per_year")
    parser.add_argument("--tables", help="warehouse folder with <table>.parquet datasets")
    parser.add_argument("--set", action="append", default=[], type=_argument, metavar="NAME=VALUE", help="argument of the job, by name")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--mode", default="errorifexists", help="save mode for --output")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    package = "blotter" if module_name.startswith("streaming.") else "blotter.plans"
    job = getattr(importlib.import_module(f"{package}.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, *([args.tables] if args.tables else []), **dict(args.set))
    if result is None:
        return
    if args.output:
        writer = result.write.mode(args.mode)
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
