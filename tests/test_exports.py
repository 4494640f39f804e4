"""Exports, the CSV round trip and written-report validation."""

from __future__ import annotations

import os
import tempfile
from copy import copy

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from ledgerspark.plans import export
from ledgerspark.plans.catalog import REPORTS, build_report, report_by_name, select_reports
from ledgerspark.plans.reports import merged_transactions
from ledgerspark.sources import schemas
from ledgerspark.sources.files import read_csv, write_csv
from ledgerspark.sources.tables import ledger_from_frames, load_ledger
from tests.compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def ledger(spark, sf0001):
    return load_ledger(spark, sf0001)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="ledgerspark-export-")


def test_select_reports_rules():
    assert len(select_reports()) == 16
    assert [r.task_id for r in select_reports(2)] == ["2.1", "2.2", "2.3", "2.4", "2.5"]
    with pytest.raises(ValueError):
        select_reports(None, 1)
    with pytest.raises(ValueError):
        select_reports(9)
    with pytest.raises(ValueError):
        select_reports(1, 7)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_report_export_writes_every_report(spark, ledger, fmt):
    target = fresh()
    summary = {r["task"]: r["rows"] for r in export.report_export(ledger, target, fmt=fmt).collect()}
    assert sorted(summary) == sorted(r.task_id for r in REPORTS)
    for report in REPORTS:
        path = export.report_folder(target, "df", report.group, report.folder_name("df"))
        assert os.path.isdir(path)
        expected = build_report(ledger, report, "df")
        assert summary[report.task_id] == expected.count()
        if fmt == "parquet":
            back = spark.read.parquet(path)
            assert back.columns == expected.columns
            assert back.schema == expected.schema or [f.dataType for f in back.schema] == [f.dataType for f in expected.schema]
            same_rows(back, spark_rows(expected))


def odd_ledger(spark):
    """A small ledger of made-up rows with NULLs, zeros, repeated rows and ids without an account."""
    types, amounts, dates = ["Professional", "Personal", None], [5.25, -3.1, 0.0, None, 5.25, 1e15], ["2020-01-31", "2021-12-01", "2021-02-30", None]
    rows = [(k % 7 or None, types[k % 3], amounts[k * k % 6], "VD", dates[k % 4]) for k in range(80)]
    accounts = [(k, 18 + 4 * k, ["VD", "GE", None][k % 3], ["Ana", None][k % 2], "Ek") for k in range(1, 6)]
    tables = (accounts, schemas.ACCOUNTS), (rows + rows[:20] + [(9, None, None, None, None)], schemas.RAW_TRANSACTIONS), ([("VD", "Vaud"), ("GE", "Geneva")], schemas.COUNTRY_ABBREVIATION)
    return ledger_from_frames(*(spark.createDataFrame(*table) for table in tables))


def test_report_export_shares_merged_transactions(spark, monkeypatch):
    ledger, seen = odd_ledger(spark), []
    write = export.write_table
    monkeypatch.setattr(export, "write_table", lambda df, *args, **named: seen.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *args, **named))
    export.report_export(ledger, fresh(), fmt="parquet")
    assert [r.task_id for r, plan in zip(REPORTS, seen, strict=True) if "InMemoryTableScan" in plan] == [r.task_id for r in REPORTS if r.merges]
    assert not merged_transactions(ledger.transactions).storageLevel.useDisk


def test_report_export_reads_back_csv_rows(spark, ledger):
    target = fresh()
    export.report_export(ledger, target, group=4, task=3)
    report = report_by_name("account_overview")
    back = read_csv(spark, export.report_folder(target, "df", 4, report.folder_name("df")))
    assert back.columns == ["id", "first_name", "last_name", "age", "country_full_name", "account_type", "total_amount"]
    assert back.count() == build_report(ledger, report).count()


def test_report_export_overwrites_and_rejects_bad_selection(ledger):
    target = fresh()
    first = export.report_export(ledger, target, group=1, task=1).collect()
    again = export.report_export(ledger, target, group=1, task=1).collect()
    assert first == again
    for kwargs in ({"group": 7}, {"group": 1, "task": 9}, {"task": 1}, {"fmt": "json"}, {"form": "xml"}):
        empty = fresh()
        with pytest.raises(ValueError):
            export.report_export(ledger, empty, **kwargs)
        assert os.listdir(empty) == []


def test_sql_form_export_uses_fixed_pivot(ledger):
    target = fresh()
    rows = {r["task"]: r["rows"] for r in export.report_export(ledger, target, form="sql", group=2).collect()}
    fixed = report_by_name("earnings_pivot_fixed", "sql")
    assert os.path.isdir(export.report_folder(target, "sql", 2, fixed.folder_name("sql")))
    assert rows["2.5"] == build_report(ledger, fixed, "sql").count()


def test_sql_folder_export_fails_on_bad_text(ledger):
    folder = fresh()
    with open(os.path.join(folder, "broken.sql"), "w") as handle:
        handle.write("SELEC id FROM accounts")
    with pytest.raises(Exception):
        export.sql_folder_export(ledger, fresh(), group=1, folder=folder)


def test_export_tables_parquet_keeps_rows(spark, odd):
    target = fresh()
    summary = {r["table"]: r["rows"] for r in export.export_tables_parquet(spark, odd, target).collect()}
    for name in export.DEFAULT_EXPORT_TABLES:
        source = spark.read.parquet(f"{odd}/{name}.parquet")
        back = spark.read.parquet(f"{target}/{name}")
        assert summary[name] == source.count()
        assert back.schema == source.schema
        assert back.exceptAll(source).isEmpty() and source.exceptAll(back).isEmpty()


def test_sorted_clients_single_ordered_file(spark):
    # Made-up holder names, including padding, NULLs and a name pair that
    # concatenates to the same text as another.
    accounts = spark.createDataFrame(
        [
            (1, 20, "VD", "A B", "C"),
            (2, 20, "VD", "A", "B C"),
            (3, 20, "VD", None, "Z"),
            (4, 20, "VD", " Anna", None),
            (5, 20, "VD", "Anna", "Ek"),
            (6, 20, "VD", "Anna", "Ek"),
            (7, 20, "VD", "Anna", None),
            (8, 20, "VD", "Émile", "x;y"),
        ],
        schemas.ACCOUNTS,
    ).repartition(4)
    path = os.path.join(fresh(), "clients")
    back = export.sorted_clients_file_export(accounts, path)
    assert len(export.data_files(path)) == 1
    rows = [tuple(r) for r in back.collect()]
    assert rows == [
        ("Émile", "x;y"),
        ("Anna", None),
        ("Anna", "Ek"),
        ("A B", "C"),
        ("A", "B C"),
        (" Anna", None),
        (None, "Z"),
    ]


def test_csv_roundtrip_odd_values(spark):
    # Made-up holders whose text holds the separator, quotes, padding and empty values.
    accounts = spark.createDataFrame(
        [
            (1, 30, "VD", "Ann;Marie", 'O"Neil'),
            (2, None, " KE ", "  Bob", ""),
            (3, 41, None, None, "   "),
        ],
        schemas.ACCOUNTS,
    )
    back = export.csv_roundtrip(accounts, os.path.join(fresh(), "accounts"))
    assert back.schema == schemas.ACCOUNTS
    same_rows(back, [(1, 30, "VD", "Ann;Marie", 'O"Neil'), (2, None, "KE", "Bob", None), (3, 41, None, None, None)])


def test_csv_read_under_schema_fails_on_misfit(spark):
    path = os.path.join(fresh(), "bad")
    write_csv(spark.createDataFrame([("x", 1)], "id string, age int"), path)
    with pytest.raises(Exception):
        read_csv(spark, path, schema=schemas.ACCOUNTS.__class__(schemas.ACCOUNTS.fields[:2])).collect()


def test_single_file_export_keeps_order(spark, ledger):
    target = fresh()
    export.report_export(ledger, target, group=3, task=5, files=1)
    report = report_by_name("distinct_clients_sorted")
    path = export.report_folder(target, "df", 3, report.folder_name("df"))
    assert len(export.data_files(path)) == 1
    back = read_csv(spark, path, schema=build_report(ledger, report).schema)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in build_report(ledger, report).collect()]


def test_export_single_statement(spark, ledger):
    path = os.path.join(fresh(), "young")
    rows = export.export_sql(ledger, "SELECT id FROM accounts WHERE age < :min_age", path, fmt="parquet")
    assert rows == ledger.accounts.where("age < 26").count()


def test_load_options_give_same_reports(spark, sf0001):
    plain = load_ledger(spark, sf0001)
    tuned = load_ledger(spark, sf0001, partitions=4, cache=True, broadcast_accounts_max_rows=1_000_000)
    for name in ("account_overview", "richest_per_country", "expenses_and_earnings"):
        report = report_by_name(name)
        same_rows(build_report(tuned, report), spark_rows(build_report(plain, report)))
    tuned.transactions.unpersist()
    tuned.accounts.unpersist()


def test_tables_stored_with_other_types(spark, sf0001):
    """A ledger stored with a BIGINT age, a DATE booking date and DECIMAL money.

    Read under the declared stored schemas the scan fails; read as stored
    (``declared=False``) it gives the same reports as the declared tables.
    """
    folder = fresh()
    plain = load_ledger(spark, sf0001, register_views=False)
    recast = {
        "accounts": plain.accounts.withColumn("age", F.col("age").cast("bigint")),
        "account_txns": plain.raw_transactions.select(
            "id",
            "account_type",
            F.col("amount").cast("decimal(12,2)").alias("amount"),
            "country",
            F.try_to_date(F.trim("transaction_date"), "yyyy-MM-dd").alias("transaction_date"),
        ),
        "country_abbreviation": plain.countries,
    }
    for name, df in recast.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(Exception):
        load_ledger(spark, folder, register_views=False).transactions.collect()
    as_stored = load_ledger(spark, folder, register_views=False, declared=False)
    for name in ("account_balances", "earnings_pivot_dynamic", "richest_per_country"):
        report = report_by_name(name)
        same_rows(build_report(as_stored, report, "df"), spark_rows(build_report(plain, report, "df")))


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_write_modes_on_folders_that_exist(spark, ledger, fmt):
    read = (lambda path: spark.read.parquet(path)) if fmt == "parquet" else (lambda path: read_csv(spark, path))
    expected = spark_rows(build_report(ledger, select_reports(1, 1)[0], "df"))
    for mode, times in {"overwrite": 1, "append": 2, "ignore": 1, "error": 1}.items():
        target = fresh()
        export.report_export(ledger, target, group=1, task=1, fmt=fmt, mode=mode)
        if mode == "error":
            with pytest.raises(AnalysisException, match="already exists"):
                export.report_export(ledger, target, group=1, task=1, fmt=fmt, mode=mode)
        else:
            again = export.report_export(ledger, target, group=1, task=1, fmt=fmt, mode=mode).first()["rows"]
            assert again == (0 if mode == "ignore" else len(expected))
        same_rows(read(f"{target}/df/task1/1.1_account_type_counts"), expected * times)
    with pytest.raises(ValueError, match="write mode"):
        export.report_export(ledger, fresh(), fmt=fmt, mode="replace")


def test_client_file_keeps_empty_null_and_odd_names_apart(spark):
    # Made-up names that a CSV file could confuse.
    names = [(None, None), ("", ""), ("A", None), ("A", ""), ("NULL", "NULL_"), ('say "hi"', "a;b"), ("back\\", 'x\\"'), ("two\nlines", "cr\r\nlf"), (" pad ", "#")]
    accounts = spark.createDataFrame([(k, 1, "VD", *pair) for k, pair in enumerate(names * 2)], schemas.ACCOUNTS)
    target = fresh()
    found = spark_rows(export.sorted_clients_file_export(accounts, target))
    assert len([f for f in os.listdir(target) if f.startswith("part")]) == 1
    order = sorted(set(names), key=lambda n: (n[1] is not None, (n[1] or "").encode()))
    filled = sorted((n for n in order if n[0] is not None), key=lambda n: n[0].encode(), reverse=True)
    assert found == filled + [n for n in order if n[0] is None]
