"""Command-line entry points, for ``spark-submit`` or ``python -m ledgerline.cli``.

Examples::

    python -m ledgerline.cli cleanse --input s3a://landing/ --output s3a://cleansed/
    python -m ledgerline.cli stage --input s3a://landing/20240101/ --root s3a://loads/ --day 20240101
    python -m ledgerline.cli finalize --root s3a://loads/ --loadid 7
    python -m ledgerline.cli audited-load --input s3a://landing/ --root s3a://loads/ [--day 20240101]
    python -m ledgerline.cli load-files --input s3a://landed/ --root s3a://loads/ [--day 20240101]
    python -m ledgerline.cli publish --root s3a://loads/ --table credit.cleansed
    python -m ledgerline.cli roll-back --root s3a://loads/ --loadid 7
    python -m ledgerline.cli compact-ledger --root s3a://loads/
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import loads
from .plans.cleanse_jobs import run_cleanse
from .plans.landed_files import load_files, read_files
from .plans.ledger_store import compact_ledger
from .sources.catalog import query_table
from .sources.files import read_records


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerline")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("cleanse", help="cleanse records and append them as CSV")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    s = sub.add_parser("stage", help="stage one load and open its ledger entry")
    s.add_argument("--input", required=True)
    s.add_argument("--root", required=True)
    s.add_argument("--day", required=True, help="run day, yyyyMMdd")
    s.add_argument("--loadid", type=int, default=None)
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s.add_argument("--cleanse", action="store_true")

    f = sub.add_parser("finalize", help="move staged rows to final and close entries")
    f.add_argument("--root", required=True)
    f.add_argument("--loadid", type=int, default=None)

    a = sub.add_parser("audited-load", help="stage, finalize and close every load of the input")
    a.add_argument("--input", required=True)
    a.add_argument("--root", required=True)
    a.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    a.add_argument("--day", default=None, help="run day, yyyyMMdd, for records without one")
    a.add_argument("--loadid", type=int, default=None, help="load id for records without one; default: the next")
    a.add_argument("--resume", action="store_true", help="skip complete loads, to finish a stopped run")

    d = sub.add_parser("load-files", help="load the days of CSV files that are new or changed")
    d.add_argument("--input", required=True, help="folder with a folder of CSV files for each day (yyyyMMdd)")
    d.add_argument("--root", required=True)
    d.add_argument("--day", default=None, help="load this day only, yyyyMMdd")
    d.add_argument("--loadid", type=int, default=None, help="load id for a new --day; default: the next")

    t = sub.add_parser("publish", help="publish the complete loads as a table and preview it")
    t.add_argument("--root", required=True)
    t.add_argument("--table", required=True, help="database.table")

    r = sub.add_parser("roll-back", help="remove one load's rows and reset its ledger entry")
    r.add_argument("--root", required=True)
    r.add_argument("--loadid", type=int, required=True)

    k = sub.add_parser("compact-ledger", help="rewrite the ledger with one file per day")
    k.add_argument("--root", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate()
    if args.command == "cleanse":
        run_cleanse(spark, args.input, args.output, args.format)
    elif args.command == "stage":
        loads.run_stage_load(spark, args.input, args.root, args.day, args.loadid, args.format, args.cleanse)
    elif args.command == "finalize":
        schema = loads.read_stage_schema_from_files(spark, args.root)
        loads.run_finalize_load(spark, args.root, schema, args.loadid)
    elif args.command == "audited-load":
        records = read_records(spark, args.input, args.format)
        records = loads.assign_load(spark, records, args.root, args.day, args.loadid)
        loads.audited_load(spark, records, args.root, resume=args.resume)
    elif args.command == "load-files":
        load_files(spark, read_files(spark, args.input), args.root, args.day, args.loadid).show()
    elif args.command == "publish":
        schema = loads.read_stage_schema_from_files(spark, args.root)
        loads.publish_complete_loads(spark, args.root, *args.table.split("."), schema)
        query_table(spark, args.table).show()
    elif args.command == "roll-back":
        loads.roll_back_load(spark, args.root, args.loadid, loads.read_stage_schema_from_files(spark, args.root))
    elif args.command == "compact-ledger":
        compact_ledger(spark, args.root)
    return 0


if __name__ == "__main__":
    sys.exit(main())
