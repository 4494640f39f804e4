"""Cleaning the feed and restating one of its years: laws that hold on any ledger, and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import cleaning
from ledgerspark.sources.tables import load_ledger
from tests.compare import same_rows

TX = "id long, account_type string, amount double, country string, transaction_date string"
# Made-up feed: a row delivered twice in two spellings, and one row for each way to be unusable.
FEED = [
    (1, "Personal", 10.005, "VD", "2021-01-05"),
    (1, " PERSONAL", 10.01, "VD", " 2021-01-05 "),
    (1, "Business", -4.0, None, "2020-03-01"),
    (2, "business ", -4.0, None, "2020-12-31"),
    (None, "Personal", 1.0, "VD", "2021-01-05"),
    (9, "Personal", 1.0, "VD", "2021-01-05"),
    (1, "Private", 1.0, "VD", "2021-01-05"),
    (1, "Personal", None, "VD", "2021-01-05"),
    (1, "Personal", 1e300, "VD", "2021-01-05"),
    (1, "Personal", 1.0, "VD", "2021-02-30"),
    (1, None, 1.0, "VD", None),
]


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame([(1, 30, "VD", "Ana", "A"), (2, 40, "KE", "Bo", "B")], "id long, age int, country string, first_name string, last_name string")


def test_clean_rows_and_reasons(spark, accounts, tmp_path):
    clean = cleaning.cleaned_ledger(spark.createDataFrame(FEED, TX), accounts, str(tmp_path))
    same_rows(
        clean,
        [
            (1, "Personal", Decimal("10.01"), "VD", dt.date(2021, 1, 5), 2),
            (1, "Business", Decimal("-4.00"), None, dt.date(2020, 3, 1), 1),
            (2, "Business", Decimal("-4.00"), None, dt.date(2020, 12, 31), 1),
        ],
    )
    reasons = ["no account id", "unknown account", "unknown account type", "no amount", "no amount", "no valid date", "unknown account type"]
    same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), [(*row, reason) for row, reason in zip(FEED[4:], reasons, strict=True)])


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_clean_copies_and_quarantine_add_up_to_the_feed(spark, tables, request, tmp_path):
    ledger = load_ledger(spark, request.getfixturevalue(tables), register_views=False)
    copies = cleaning.cleaned_ledger(ledger.raw_transactions, ledger.accounts, str(tmp_path)).agg(F.sum("copies")).first()[0]
    assert copies + spark.read.parquet(f"{tmp_path}/quarantine").count() == ledger.raw_transactions.count()


def _files(folder) -> dict[str, dict[str, int]]:
    """Data files of each year's folder with their time of writing."""
    years = [d for d in os.listdir(folder) if "=" in d]
    return {d: {f: os.stat(f"{folder}/{d}/{f}").st_mtime_ns for f in os.listdir(f"{folder}/{d}") if f.startswith("part")} for d in years}
