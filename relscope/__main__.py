"""Run a job from the command line and write its result.

    python -m relscope BASE_DIR OUTPUT [--job NAME] [--format parquet]

On a cluster, ship the package with the job:
``spark-submit --py-files relscope.zip relscope/__main__.py BASE_DIR OUTPUT``.  ``BASE_DIR`` holds the
tables as ``<name>.parquet``; the result of the job (by default the whole
report) is written to ``OUTPUT``, which must not exist yet: nothing already
there is replaced or removed.
"""

from __future__ import annotations

import argparse
import inspect

from relscope import jobs
from relscope.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="relscope", description="Run a relscope job and write its result.")
    parser.add_argument("base_dir", help="folder holding query_judgments.parquet, product_catalog.parquet, ...")
    parser.add_argument("output", help="where to write the result; must not exist yet")
    parser.add_argument("--job", default="complete_analysis", choices=job_names())
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.base_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main()
