"""Command line: run report exports and SQL folders with ``spark-submit``.

Examples::

    spark-submit --py-files ledgerspark.zip ledgerspark/cli.py export \\
        --source s3a://bucket/ledger --target s3a://bucket/out --group 4 --task 1 --form df
    python -m ledgerspark sql-folder --source /data/ledger --target /data/out --group 2
    python -m ledgerspark quality --source /data/ledger

The Spark session comes from the environment (``spark-submit`` settings or
a local default); results summaries are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerspark.plans import export, quality
from ledgerspark.sources.files import MODES
from ledgerspark.sources.tables import load_ledger


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerspark", description="Ledger reports on Spark")
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("export", help="write reports, one folder each")
    run.add_argument("--source", required=True, help="folder (URI) holding the stored tables")
    run.add_argument("--target", required=True, help="folder (URI) to write the reports into")
    run.add_argument("--group", type=int, help="report group; all groups when omitted")
    run.add_argument("--task", type=int, help="report number within the group; needs --group")
    run.add_argument("--form", choices=["df", "sql"], default="df")
    run.add_argument("--format", dest="fmt", choices=["csv", "parquet"], default="csv")
    run.add_argument("--files", type=int, help="number of files per report folder")
    run.add_argument("--mode", choices=MODES, default="overwrite", help="what to do with report folders that exist")
    run.add_argument("--cache", action="store_true", help="keep the typed tables cached across reports")

    folder = commands.add_parser("sql-folder", help="run every SQL text of a group's folder")
    folder.add_argument("--source", required=True)
    folder.add_argument("--target", required=True)
    folder.add_argument("--group", type=int, help="group 1 to 4; all when omitted")
    folder.add_argument("--mode", choices=MODES, default="overwrite", help="what to do with result folders that exist")
    folder.add_argument("--folder", help="folder of .sql files (defaults to the shipped report texts)")

    check = commands.add_parser("quality", help="count the feed's quality issues and check the account key")
    check.add_argument("--source", required=True)
    check.add_argument("--fail-on-key", action="store_true", help="fail when an account id repeats")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerspark-{args.command}").getOrCreate()
    if args.command == "export":
        ledger = load_ledger(spark, args.source, cache=args.cache)
        summary = export.report_export(
            ledger, args.target, form=args.form, group=args.group, task=args.task, fmt=args.fmt, files=args.files, mode=args.mode
        )
    elif args.command == "sql-folder":
        ledger = load_ledger(spark, args.source)
        summary = export.sql_folder_export(ledger, args.target, group=args.group, folder=args.folder, mode=args.mode)
    else:
        ledger = load_ledger(spark, args.source)
        quality.account_key_check(ledger.accounts, fail=args.fail_on_key).show(truncate=False)
        summary = quality.transaction_quality_report(ledger.raw_transactions, ledger.accounts)
    summary.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
