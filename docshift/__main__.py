"""Command-line runner: ``python -m docshift`` (or ``spark-submit`` of this module's file).

  full   SOURCE TARGET [--store DIR]   run every job, writing each table under TARGET
         [--since DATE] [--KIND-since DATE]   retention cutoffs: for all, or for users, launches, items, logs, attachments
  top-up SOURCE TARGET                 add the users, projects, launches and items of a later export to a loaded TARGET
  verify SOURCE TARGET                 list launches, items and logs of TARGET that are missing, changed, repeated or unknown
         (both with the cutoffs of the full run)
  table  NAME SOURCE OUT               write one published table (see ``docshift.jobs``) to OUT
  list                                 print the published table names

The Spark session is taken from the environment (``getOrCreate``), so
cluster settings come from ``spark-submit`` or ``spark-defaults.conf``.
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields
from datetime import date

from docshift import jobs
from docshift.plans.context import Cutoffs

# Published tables: every public function of ``jobs`` taking (spark, source_dir).
TABLES = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
}


def _date(value: str) -> str:
    return date.fromisoformat(value).isoformat()


def cutoffs(args: argparse.Namespace) -> Cutoffs:
    """Retention cutoffs from ``--since`` and the options for single kinds, which come first."""
    given = {f.name: getattr(args, f"{f.name}_since") or args.since for f in fields(Cutoffs)}
    if not args.logs_since:
        given["logs"] = None  # logs follow launches
    return Cutoffs(**{kind: value for kind, value in given.items() if value})


def argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docshift")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full", help="run every job into a target folder")
    full.add_argument("--store", help="root of the file store for relocated attachments and avatars")
    top_up = sub.add_parser("top-up", help="add what a later export has and a loaded target lacks")
    verify = sub.add_parser("verify", help="compare a loaded target with the export")
    for run in (full, top_up, verify):
        run.add_argument("source")
        run.add_argument("target")
        run.add_argument("--since", type=_date, metavar="DATE", help="leave out what is older (UTC, YYYY-MM-DD)")
        for field in fields(Cutoffs):
            run.add_argument(f"--{field.name}-since", type=_date, metavar="DATE", help=f"cutoff for {field.name} alone")
    one = sub.add_parser("table", help="write one published table")
    one.add_argument("name", choices=sorted(TABLES))
    one.add_argument("source")
    one.add_argument("out")
    sub.add_parser("list", help="list published tables")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = argument_parser().parse_args(argv)

    if args.command == "list":
        for name in sorted(TABLES):
            print(name)
        return 0

    from pyspark.sql import SparkSession

    from docshift.session import checkpoint_dir

    spark = SparkSession.builder.appName("docshift").getOrCreate()
    checkpoint_dir(spark)
    if args.command == "full":
        from docshift.plans.context import Migration
        from docshift.plans.migration import run_migration
        from docshift.sources.id_maps import load_id_maps

        store = args.store or f"{args.target.rstrip('/')}/_files"
        known = load_id_maps(spark, f"{args.target.rstrip('/')}/_id_maps")  # a repeated run keeps the ids of the first
        counts = run_migration(Migration(spark, args.source, cutoffs(args), known_ids=known), args.target.rstrip("/"), store)
        for row in counts.orderBy("table").collect():
            print(f"{row['table']}\t{row['rows']}")
    elif args.command == "top-up":
        from docshift.plans.loads import top_up_target

        top_up_target(spark, args.source, args.target, cutoffs(args))
    elif args.command == "verify":
        from docshift.plans.audit import verify_target
        from docshift.plans.context import Migration
        from docshift.sources.id_maps import load_id_maps

        known = load_id_maps(spark, f"{args.target.rstrip('/')}/_id_maps")
        for row in verify_target(Migration(spark, args.source, cutoffs(args), known_ids=known), args.target).groupBy("entity", "problem").count().collect():
            print(*row, sep="\t")
    else:
        TABLES[args.name](spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
