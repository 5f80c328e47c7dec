"""Command line: run one job over a folder of delivered tables.

    python -m pitwall list
    python -m pitwall <job> <source_dir> [--output PATH] [--show N] [--master URL]

``--output`` writes the result as Parquet (overwriting); otherwise the first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pitwall.plans import (
    audits,
    dominance,
    estimates,
    exploration,
    history,
    loading,
    marts,
    models,
    racing_stats,
    raw_files,
)
from pitwall.session import build_session

MODULES = (loading, marts, dominance, audits, racing_stats, exploration, raw_files, history, estimates, models)


def jobs() -> dict:
    """Every ``*_job(spark, source_dir)`` of the plans, by name without the suffix."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder of <feed>.parquet tables or, for analyses, a warehouse of processed tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; try 'list'")
    spark = build_session(args.master)
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
