"""Command line: run one job over a folder of input tables.

    python -m roomsense JOB DATA_DIR [--out PATH] [--master URL] [--checkpoint-dir DIR] [--show N]

Jobs are the public functions of ``roomsense.plans.*`` that take a session
and a data folder (``python -m roomsense --list`` prints them).  With
``--out`` the result is written as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ("archive", "messages", "meter", "payloads", "reading_archive", "records", "streams")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"roomsense.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[attr] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m roomsense", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    from roomsense.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"roomsense-{args.job}", conf)
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
