"""Run one report from the command line.

    python -m daybook list
    python -m daybook run energy_yearly_means /data/warehouse --show 20
    python -m daybook run sales_kpis /data/warehouse --param regions='["West"]' --out /data/reports/kpis

Parameters are JSON values passed by name to the report function. With
``--out`` the result is written as Parquet (overwriting that folder);
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from daybook.plans import catalog
from daybook.session import build_session


def reports() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daybook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("base", help="folder holding <table>.parquet")
    run.add_argument("--param", action="append", default=[], help="name=JSON value")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    known = reports()
    if args.command == "list":
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.report not in known:
        print(f"unknown report {args.report!r}; see 'python -m daybook list'", file=sys.stderr)
        return 2
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = json.loads(value)
    spark = build_session(args.master)
    result = known[args.report](spark, args.base, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
