"""Run one job from the command line.

    python -m motorlot JOB TABLES_FOLDER [--out FOLDER] [--show N]

JOB is a job name such as ``brand_share``, ``daily_replay`` or
``market_analysis`` (``python -m motorlot --list`` prints them). The result
is written as Parquet to ``--out`` if given, else its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from motorlot.plans import analysis, crawl, history, jobs, landing, market, pricing, warehouse
from motorlot.session import build_session

MODULES = [analysis, warehouse, landing, crawl, pricing, market, history, jobs]


def available_jobs() -> dict:
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and str(sig.return_annotation) == "DataFrame":
                out[name] = fn
    return out


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="python -m motorlot", description="Run one marketplace job.")
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?", help="folder holding the input tables")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master", default=None)
    p.add_argument("--list", action="store_true", help="list the jobs")
    a = p.parse_args(argv)
    jobs_by_name = available_jobs()
    if a.list or not a.job:
        for name in sorted(jobs_by_name):
            doc = (jobs_by_name[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if a.root is None:
        p.error("TABLES_FOLDER is required")
    spark = build_session(a.master)
    df = jobs_by_name[a.job](spark, a.root)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
