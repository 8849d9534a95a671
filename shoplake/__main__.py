"""Run one job from the command line and write its result as Parquet.

    python -m shoplake <job> <data_dir> <out_dir> [--param name=value ...] [--master local[*]]

Parameters are passed to the job as strings, except integers, which are
converted. ``python -m shoplake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.out_dir) or args.job not in job_names():
        parser.error("give a job name (see --list), a data folder and an output folder")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
