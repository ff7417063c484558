"""Run one named job and write its result as Parquet.

    python -m mintmark sales_reports.top_resales <tables folder> <output folder> [--master local[8]]
    python -m mintmark warehouse_load.load_warehouse_day <tables folder> <output folder> --set store=<folder> --set day=2024-12-20

The job is ``<module>.<function>`` of ``mintmark.plans`` (or
``mintmark.streaming.ingest``); it is called with the session and the
tables folder, and its DataFrame is written to the output folder. ``--set``
passes further arguments of the job by name, as text.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from mintmark.session import build_session

PACKAGES = ("mintmark.plans", "mintmark.streaming")


def resolve(job: str):
    module_name, _, function = job.rpartition(".")
    if not module_name or not function:
        raise SystemExit(f"job must read <module>.<function>, got {job!r}")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        fn = getattr(module, function, None)
        if callable(fn):
            return fn
    raise SystemExit(f"no job named {job!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mintmark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. sales_reports.top_resales")
    parser.add_argument("tables", help="folder with one Parquet table per name")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job, e.g. token=12")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    options = dict(option.split("=", 1) for option in args.set if "=" in option)
    unknown = [o for o in args.set if o.partition("=")[0] not in [*inspect.signature(fn).parameters][2:] or "=" not in o]
    if unknown:
        raise SystemExit(f"{args.job} takes no argument {', '.join(unknown)}")
    spark = build_session(args.master)
    fn(spark, args.tables, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
