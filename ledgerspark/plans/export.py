"""Exports: reports to folders, SQL folders, table conversion, CSV round trip.

Every report export takes one of Spark's write modes for folders that exist:
``overwrite`` (the default) replaces them, so rerunning after a stopped run
also replaces what that run left half written; ``append`` adds to them;
``ignore`` leaves them as they are; ``error`` fails. Selections and modes are
validated before anything is written.

The results are small summary tables (one row per folder written) built on
Spark's driver from the row counts observed while each folder was written.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import copy

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerspark.plans.catalog import FORMS, build_report, merging_texts, run_sql, select_reports, sql_folder
from ledgerspark.plans.reports import distinct_clients_sorted, merged_transactions
from ledgerspark.sources import schemas
from ledgerspark.sources.files import CSV_SEPARATOR, FORMATS, MODES, read_csv, write_table
from ledgerspark.sources.tables import Ledger, read_table

# Groups whose SQL report texts are run by folder.
SQL_FOLDER_GROUPS = (1, 2, 3, 4)
DEFAULT_EXPORT_TABLES = ("accounts", "account_txns", "country_abbreviation")


def _summary(spark: SparkSession, key: str, rows: list[tuple[str, int]]) -> DataFrame:
    schema = StructType([StructField(key, StringType()), StructField("rows", LongType())])
    return spark.createDataFrame(rows, schema)


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; modes are {MODES}")


@contextmanager
def _merged_once(ledger: Ledger) -> Iterator[DataFrame]:
    """The ledger's merged transactions, kept on the executors' disks from their first use until the end.

    They are dealt out by account, of which each has a few merged rows at most, so that totals of accounts need no shuffle.
    """
    merged = merged_transactions(ledger.transactions).repartition("id").persist(StorageLevel.DISK_ONLY)
    try:
        yield merged
    finally:
        merged.unpersist()


def report_folder(target: str, form: str, group: int, folder_name: str) -> str:
    return f"{target.rstrip('/')}/{form}/task{group}/{folder_name}"


def _in_files(df: DataFrame, files: int) -> DataFrame:
    """Deal rows out to ``files`` partitions in their present order, sorted after the last exchange."""
    numbered = df.withColumn("_place", F.monotonically_increasing_id())
    return numbered.repartitionByRange(files, "_place").sortWithinPartitions("_place").drop("_place")


def report_export(
    ledger: Ledger,
    target: str,
    form: str = "df",
    group: int | None = None,
    task: int | None = None,
    fmt: str = "csv",
    files: int | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Run the selected reports and write each to its own folder.

    Folders are ``<target>/<form>/task<group>/<group>.<task>_<name>``.
    ``files`` limits the number of files per folder and keeps a sorted report's
    order; by default every final task writes its own file. ``mode`` says what
    happens to folders that exist. Returns ``task, rows``: one row per selected
    report with the number of data rows written. An unknown form, format,
    mode, group or task, or a task without a group, raises ``ValueError``
    before anything is written.

    Reports that need only totals of the transactions share them merged by
    account and type, in their DataFrame form.
    """
    if form not in FORMS:
        raise ValueError(f"unknown form {form!r}; forms are {FORMS}")
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; formats are {FORMATS}")
    _check_mode(mode)
    chosen = select_reports(group, task)
    shared = form == "df" and sum(report.merges for report in chosen) > 1
    written = []
    with _merged_once(ledger) as transactions:
        totals = copy(ledger)
        totals.transactions = transactions
        for report in chosen:
            path = report_folder(target, form, report.group, report.folder_name(form))
            result = build_report(totals if shared and report.merges else ledger, report, form)
            written.append((report.task_id, write_table(_in_files(result, files) if files else result, path, fmt=fmt, mode=mode)))
    return _summary(ledger.spark, "task", written)


def export_sql(
    ledger: Ledger,
    text: str,
    path: str,
    fmt: str = "csv",
    args: dict | None = None,
    mode: str = "overwrite",
    transactions: DataFrame | None = None,
) -> int:
    """Run one SQL statement over the ledger tables, write its result and return its row count.

    ``transactions`` take the place of the ledger's, if given.
    """
    return write_table(run_sql(ledger, text, args, transactions), path, fmt=fmt, mode=mode)


def sql_files(folder: str) -> list[str]:
    """The ``.sql`` files of a folder, sorted by name."""
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".sql"))


def sql_folder_export(
    ledger: Ledger,
    target: str,
    group: int | None = None,
    folder: str | None = None,
    args: dict | None = None,
    fmt: str = "csv",
    mode: str = "overwrite",
) -> DataFrame:
    """Run every SQL text in a group's folder over the ledger tables and write each result.

    ``group`` None runs every group. ``folder`` defaults to the report texts
    shipped with the library. Each result is written as ``;`` CSV (or Parquet)
    under ``<target>/sql/task<group>/<file stem>``; ``mode`` says what happens to
    folders that exist. Returns ``file, rows``. A text that fails to parse fails
    the job.

    Texts of the library that need only totals of the transactions share them
    merged by account and type. All other texts, changed ones too, read every row.
    """
    _check_mode(mode)
    if group is None:
        groups = list(SQL_FOLDER_GROUPS)
    elif group in SQL_FOLDER_GROUPS:
        groups = [group]
    else:
        raise ValueError(f"unknown report group {group}; groups are {list(SQL_FOLDER_GROUPS)}")
    if folder is not None and len(groups) != 1:
        raise ValueError("a folder can be given only together with its group")
    texts = []
    for g in groups:
        for path in sql_files(folder or sql_folder(g)):
            with open(path, encoding="utf-8") as handle:
                texts.append((g, os.path.basename(path), handle.read()))
    merging = merging_texts()
    shared = sum(text in merging for _, _, text in texts) > 1
    written = []
    with _merged_once(ledger) as merged:
        for g, name, text in texts:
            out = f"{target.rstrip('/')}/sql/task{g}/{name[: -len('.sql')]}"
            transactions = merged if shared and text in merging else None
            written.append((name, export_sql(ledger, text, out, fmt, args, mode, transactions)))
    return _summary(ledger.spark, "file", written)


def export_tables_parquet(
    spark: SparkSession, source: str, target: str, tables: Iterable[str] = DEFAULT_EXPORT_TABLES
) -> DataFrame:
    """Convert named stored tables to Parquet folders ``<target>/<table>``, rows kept as they are.

    Returns ``table, rows``.
    """
    written = []
    for name in tables:
        path = f"{target.rstrip('/')}/{name}"
        written.append((name, write_table(read_table(spark, source, name), path, fmt="parquet")))
    return _summary(spark, "table", written)


def csv_roundtrip(accounts: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write accounts as ``;`` CSV with a header and read them back under the declared schema.

    Text comes back without surrounding white space, and empty text as NULL;
    values holding ``;``, ``"`` or line feeds survive. Reading fails on a value
    that does not fit the schema. Files with line feeds in values can't be split
    among tasks, so each holds ``rows_per_file`` rows at most.
    """
    rows = accounts.select(*schemas.ACCOUNTS.fieldNames())
    rows.write.mode("overwrite").options(sep=CSV_SEPARATOR, header=True, maxRecordsPerFile=rows_per_file).csv(path)
    return read_csv(accounts.sparkSession, path, schema=schemas.ACCOUNTS, multi_line=True)


def _null_marker(names: DataFrame) -> str:
    """A text that no name equals, to stand for NULL in a file."""
    longest = [F.max(F.when(F.col(c).rlike(r"\ANULL_*\z"), F.length(c))) for c in names.columns]
    taken = max((n for n in names.agg(*longest).first() if n is not None), default=0)
    return "NULL".ljust(taken + 1, "_")


def sorted_clients_file_export(accounts: DataFrame, path: str) -> DataFrame:
    """Write the distinct holder names as one CSV file, first name descending.

    Names are made distinct in parallel; the one task that writes the file
    sorts them, as moving sorted partitions together need not keep their order.
    Values are written exactly, line feeds and quotes included; NULL is written
    as ``NULL``, with underscores added if a holder has that name, and an empty
    name as ``""``. Returns the file read back in file order.
    """
    names = distinct_clients_sorted(accounts).repartition(1)
    exact = {"sep": CSV_SEPARATOR, "header": True, "nullValue": _null_marker(accounts.select("first_name", "last_name")), "escape": '"'}
    exact |= {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    in_order = names.sortWithinPartitions(F.col("first_name").desc_nulls_last(), F.col("last_name").asc_nulls_first())
    in_order.write.mode("overwrite").options(**exact).csv(path)
    schema = StructType([StructField("first_name", StringType()), StructField("last_name", StringType())])
    return accounts.sparkSession.read.schema(schema).options(**exact, multiLine=True, mode="FAILFAST").csv(path)


def data_files(path: str) -> list[str]:
    """Data files of a local output folder (no markers or checksums)."""
    return sorted(f for f in os.listdir(path) if not f.startswith(("_", ".")))

