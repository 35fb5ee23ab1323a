"""Run one job from the command line.

    python -m cartwright                      # list the jobs
    python -m cartwright JOB DATA_DIR         # show the first rows of JOB's result
    python -m cartwright JOB DATA_DIR --output PATH [--format parquet|csv|json]

``DATA_DIR`` holds the landed tables (``<name>.parquet``). With ``--output`` the whole result is
written by Spark to ``PATH`` instead of being shown. Jobs that write take ``--target FOLDER``, where a run that
stopped is continued, and loads take ``--loaded-at TIME``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from cartwright import jobs
from cartwright.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartwright", description="Run one cartwright job.")
    parser.add_argument("job", nargs="?", help="job name; omit to list the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder of the landed tables")
    parser.add_argument("--output", help="write the whole result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", help="Spark master, for example local[8]; default from the environment")
    parser.add_argument("--target", help="folder of a refresh or a stream, to continue it")
    parser.add_argument("--loaded-at", type=datetime.fromisoformat, help="load time to stamp; default now")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    if not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job or missing DATA_DIR; jobs: {', '.join(job_names())}")
    job = getattr(jobs, args.job)
    options = {name: getattr(args, name) for name in ("target", "loaded_at") if getattr(args, name) is not None}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(options)}")
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **options)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
