"""Run one ratekit job from the command line.

    spark-submit --py-files ratekit.zip run_job.py rate_report_by_entity /data/landing --out /data/published/report
    python -m ratekit coverage_sentences /data/landing --show

The job reads the stored tables under the data folder.  Its result is
written as Parquet to ``--out`` (replacing earlier output), shown with
``--show``, or its physical plan printed with ``--explain``; jobs that publish tables themselves take ``--out`` as their
output folder.  Keyword options of a job are passed as ``--param name=value``
(values are parsed as Python literals when possible).
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from pyspark.sql import SparkSession

from ratekit import jobs
from ratekit.sources.report_io import write_table


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratekit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=_job_names(), metavar="job", help="job name, as in ratekit.jobs")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--show", action="store_true", help="print the result instead of writing it")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan of the result")
    parser.add_argument("--param", action="append", default=[], help="job option as name=value")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    params = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in params.items()}
    publishes = "out_dir" in inspect.signature(job).parameters
    if publishes and args.out:
        kwargs["out_dir"] = args.out

    spark = SparkSession.builder.appName(f"ratekit-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **kwargs)
    if result is None:
        return 0
    if args.explain:
        result.explain("formatted")
    elif args.show:
        result.show(50, truncate=False)
    elif args.out and not publishes:
        write_table(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
