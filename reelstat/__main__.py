"""Run one job from the command line and write its result.

    python -m reelstat QUERY --data DIR [--format parquet|csv] --out PATH
    python -m reelstat --list

The session comes from ``spark-submit`` (or a local default); the result is
written as Parquet to ``--out`` (the job fails if it exists), or shown when
``--show N`` is given instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelstat import session
from reelstat.plans import jobs


def available() -> dict:
    """Job name to job function, for every job in ``reelstat.plans.jobs``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the chosen job, write or show its result."""
    p = argparse.ArgumentParser(prog="reelstat")
    p.add_argument("query", nargs="?")
    p.add_argument("--data", help="folder holding <table>.parquet or <table>.csv")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--out", help="where to write the result as Parquet")
    p.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    p.add_argument("--list", action="store_true", help="list the queries")
    a = p.parse_args(argv)
    names = available()
    if a.list or not a.query:
        print("\n".join(sorted(names)))
        return 0
    if a.query not in names or not a.data or not (a.out or a.show):
        p.error("give a known query, --data, and --out or --show")
    spark = session.builder("reelstat-" + a.query).getOrCreate()
    df = names[a.query](spark, a.data, fmt=a.format)
    if a.show:
        df.show(a.show, truncate=False)
    else:
        df.write.mode("errorifexists").parquet(a.out)
    session.discard_all(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
