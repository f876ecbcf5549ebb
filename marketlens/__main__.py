"""Run one job from the command line.

    python -m marketlens <job> <tables_dir> [name=value ...] [--out PATH] [--show N]

``<job>`` is a function of ``marketlens.plans.jobs`` (or ``new_order_intake``,
or a streaming job) taking ``(spark, tables_dir, ...)``; ``name=value`` pairs
are passed as keyword arguments (numbers become ints). The result is written
as Parquet to ``--out`` when given, and its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from marketlens.plans import intake, jobs
from marketlens.session import build_session
from marketlens.streaming import jobs as streams


def find_job(name: str):
    """The job called ``name``; cleaning steps run as their ``<name>_job`` wrappers."""
    if hasattr(jobs, f"{name}_job"):
        return getattr(jobs, f"{name}_job")
    for module in (jobs, intake, streams):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def parse_params(pairs: list[str]) -> dict[str, object]:
    params: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="name=value keyword arguments")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"marketlens-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.tables_dir, **parse_params(args.params))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
