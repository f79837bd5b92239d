"""Command line: ``python -m ledgerline JOB SOURCE_DIR [--show N] [--master URL] [--warehouse DIR] ...``."""

from __future__ import annotations

import argparse
import inspect

from ledgerline import jobs
from ledgerline.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    parser.add_argument("--warehouse", help="folder that keeps the job's tables and cursor between runs")
    parser.add_argument("--start-cursor", help="time after which a new warehouse loads orders")
    parser.add_argument("--start-date", help="first day of a backfill, as 2026-01-31")
    parser.add_argument("--end-date", help="last day of a backfill")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    names = ("warehouse", "start_cursor", "start_date", "end_date")
    options = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    spark = build_session(args.master)
    job(spark, args.source_dir, **options).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
