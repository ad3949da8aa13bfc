"""Command line: run one named job over a source location.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/mrrkit \\
        -m mrrkit gross_mrr s3a://billing/raw --as-of 2026-12-31 --output s3a://marts/gross

or ``python -m mrrkit ...`` for a local session.  The job's result is written
as Parquet to ``--output`` (replaced in full) or, without it, its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from mrrkit.plans import continuous, jobs, marts, warehouse


def _job(name: str):
    for module in (jobs, marts, continuous, warehouse):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mrrkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example gross_mrr or data_quality_report")
    parser.add_argument("location", help="folder holding <table>.parquet for the raw tables")
    parser.add_argument("--as-of", help="horizon date for open subscriptions (YYYY-MM-DD)")
    parser.add_argument("--output", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    fn = _job(args.job)
    spark = SparkSession.builder.appName(f"mrrkit-{args.job}").getOrCreate()
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.location, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
