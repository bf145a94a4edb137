"""Command line: run one job over a folder of extracts.

    python -m tidewater <job> <extracts_dir> [--show N] [--out PATH --format parquet|json]

Under ``spark-submit`` the session takes its settings from the submit
command; the adaptive-execution settings of ``session.CLUSTER_SETTINGS`` are
applied unless ``--no-cluster-settings`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewater import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run one tidewater job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("extracts_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--no-cluster-settings", action="store_true")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tidewater.session import apply_settings

    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    if not args.no_cluster_settings:
        apply_settings(spark)
    result = getattr(jobs, args.job)(spark, args.extracts_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
