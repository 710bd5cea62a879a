"""Run one named query over a folder of tables from the command line.

    python -m concord reconciliation_totals /data/register --master local[8]
    python -m concord reconcile_all /data/register --out /data/runs/totals.parquet
    python -m concord sql_comparison /data/register --sql my_comparison.sql
    python -m concord reconcile_from_sql /data/register --sql status=my_status.sql --reports /data/reports
    python -m concord register_prefix_load /data/register -n 1000
    python -m concord --list
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable
from pathlib import Path

from concord.operators.checks import CHECKS
from concord.plans import queries
from concord.session import build_session


def available() -> dict:
    """Public functions of ``concord.plans.queries`` that take (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def _sql_texts(parser: argparse.ArgumentParser, query: str, function: Callable, files: list[str]) -> dict:
    """The arguments that carry the texts of the ``--sql`` files."""
    taken = inspect.signature(function).parameters
    if not files:
        return {}
    if "texts" in taken:
        pairs = [f.partition("=") for f in files]
        if any(check not in CHECKS or not path for check, _, path in pairs):
            parser.error(f"{query} takes --sql CHECK=FILE, with a check of {', '.join(CHECKS)}")
        return {"texts": {check: Path(path).read_text(encoding="utf-8") for check, _, path in pairs}}
    if "sql_text" not in taken or len(files) > 1:
        parser.error(f"{query} takes {'one SQL file' if 'sql_text' in taken else 'no SQL text'}")
    return {"sql_text": Path(files[0]).read_text(encoding="utf-8")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m concord", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    parser.add_argument("--sql", action="append", default=[], help="file with SQL text; for queries that run all checks CHECK=FILE, once for each check")
    parser.add_argument("--reports", dest="out_dir", default=None, help="folder for the reports")
    parser.add_argument("-n", type=int, default=None, help="lines or keys of a trial run (0: all)")
    args = parser.parse_args(argv)

    names = available()
    if args.list:
        for name, fn in sorted(names.items()):
            doc = inspect.getdoc(fn) or ""
            print(f"{name:34s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if not args.query or not args.data_dir:
        parser.error("a query name and a data folder are required")
    if args.query not in names:
        parser.error(f"unknown query {args.query!r}; use --list")
    extra = {name: value for name in ("out_dir", "n") if (value := getattr(args, name)) is not None}
    for name in extra:
        if name not in inspect.signature(names[args.query]).parameters:
            parser.error(f"{args.query} takes no {name}")
    extra |= _sql_texts(parser, args.query, names[args.query], args.sql)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master, app_name=f"concord-{args.query}")
    try:
        result = names[args.query](spark, args.data_dir, **extra)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
