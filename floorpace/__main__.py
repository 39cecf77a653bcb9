"""Run one job over a folder of tables: ``python -m floorpace JOB TABLES [--out PATH]``.

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (or CSV with ``--csv``). ``--list`` shows the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from floorpace.plans import jobs


def available() -> dict:
    """Jobs that need nothing but a session and a folder."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="floorpace", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in found or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    from floorpace.session import session

    spark = session(f"floorpace-{args.job}")
    df = found[args.job](spark, args.tables)
    if not args.out:
        df.show(20, truncate=False)
    elif args.csv:
        df.write.mode("overwrite").option("header", True).csv(args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
