"""Run one job over a folder of shop tables and print its result.

    python -m cartlens refresh_funnel /data/shop
    python -m cartlens segment_abandonment_monthly /data/shop --rows 50
    python -m cartlens --list
    spark-submit --py-files cartlens.zip cartlens/__main__.py refresh_funnel hdfs:///shop

Under spark-submit the submitted master and settings are used; otherwise a
local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartlens import jobs
from cartlens.operators.reports import preview

# Helpers of the jobs module that are not jobs themselves.
_NOT_JOBS = {"table_path", "default_root", "raw_events", "clean", "session_table", "cart_feature_table", "model_scores", "landing_lines"}


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in _NOT_JOBS or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartlens", description="Run a cartlens job and print its result.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding shop_events, landing_lines and model_scores")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir:
        parser.error("data_dir is required")
    preview(getattr(jobs, args.job)(_session(), args.data_dir), args.rows).show(args.rows, truncate=False)
    return 0


def _session():
    """The cluster session under spark-submit (a master is configured), else a local one."""
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    from cartlens.session import local_session

    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("cartlens").getOrCreate()
    return local_session()


if __name__ == "__main__":
    sys.exit(main())
