"""Command line: run one job into a Parquet folder, or refresh the warehouse.

    python -m starmart list
    python -m starmart run <job> <base_path> <out_path> [--master local[8]]
    python -m starmart refresh <base_path> <target> [--through YYYY-MM-DD] [--master ...]

``run`` writes the job's result with overwrite. ``refresh`` processes the rows landed after the last
committed refresh up to ``--through`` (default: the last load day present) and prints the run's
quality counts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json

from starmart import jobs
from starmart.plans.refresh import WarehouseRefresh
from starmart.session import build_session
from starmart.sources.feeds import FEEDS


def _runs_on_a_folder(fn) -> bool:
    """Whether a session and a folder of tables are all that a function needs."""
    needed = [name for name, p in inspect.signature(fn).parameters.items() if p.default is inspect.Parameter.empty]
    return needed == ["spark", "base_path"]


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and _runs_on_a_folder(fn))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("base_path")
    run.add_argument("out_path")
    run.add_argument("--master", default=None)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("base_path")
    refresh.add_argument("target")
    refresh.add_argument("--through", default=None)
    refresh.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(args.master) if args.master else build_session()
    if args.command == "run":
        if args.job not in job_names():
            parser.error(f"unknown job {args.job}; see `python -m starmart list`")
        getattr(jobs, args.job)(spark, args.base_path).write.mode("overwrite").parquet(args.out_path)
    else:
        through = (dt.date.fromisoformat(args.through) if args.through
                   else jobs.load_days(spark, args.base_path, [f.table for f in FEEDS])[-1])
        quality = WarehouseRefresh(spark, args.base_path, args.target).run(through)
        print(json.dumps({"through": through.isoformat(), "quality": quality}, indent=1))


if __name__ == "__main__":
    main()
