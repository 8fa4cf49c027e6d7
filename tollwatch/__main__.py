"""Run a named job over a tables folder and write its result as Parquet.

    python -m tollwatch --list
    python -m tollwatch high_frequency_caller_alerts /data/tables /data/out/hf

Jobs are the functions of ``tollwatch.plans`` (``rule_jobs``, ``ingest_jobs``,
``store_jobs``, ``report_jobs``, ``stream_jobs``).  On a cluster, submit this
module with ``spark-submit`` and the session picks up the cluster's settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tollwatch.plans import ingest_jobs, report_jobs, rule_jobs, store_jobs, stream_jobs
from tollwatch.session import build_session

MODULES = (rule_jobs, ingest_jobs, store_jobs, report_jobs, stream_jobs)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tollwatch",
                                     description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("out_path", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode for the result (default: errorifexists)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.out_path):
        parser.error("job, tables_dir and out_path are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"tollwatch-{args.job}")
    jobs[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
