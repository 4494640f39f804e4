"""Balances before a day and the payments they do not cover, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerspark.plans import overdrafts
from tests.compare import same_rows

LANDED = "file_name string, line_no int, id long, amount decimal(18,2), transaction_date date"
BOOKS = "id long, amount decimal(18,2), transaction_date date"


def _day(n: int | None) -> dt.date | None:
    return None if n is None else dt.date(2021, 3, 1) + dt.timedelta(days=n)


def test_rows_worked_out_by_hand(spark):
    books = [(1, "10.00", 0), (1, "10.00", 0), (1, "-5.50", 2), (1, None, 2), (1, "99.00", None), (None, "7.00", 0), (2, "-1.00", 5)]
    books = spark.createDataFrame([(i, a and Decimal(a), _day(d)) for i, a, d in books], BOOKS)
    # id, amount, day; then the balance before it and whether it is overdrawn
    cases = [
        (1, "-1.00", 0, 0.0, True),
        (1, "-20.00", 1, 20.0, False),
        (1, "-20.00", 2, 20.0, False),
        (1, "-14.51", 3, 14.5, True),
        (1, "-14.50", 3, 14.5, False),
        (1, None, 3, 14.5, None),
        (1, "-1.00", None, None, None),
        (None, "-1.00", 3, None, None),
        (2, "0.50", 9, -1.0, False),
        (3, "-0.01", 9, 0.0, True),
        (3, "-0.01", 9, 0.0, True),
    ]
    landed = [("f", n, i, a and Decimal(a), _day(d)) for n, (i, a, d, _, _) in enumerate(cases)]
    expected = [(*row, balance, overdrawn) for row, (_, _, _, balance, overdrawn) in zip(landed, cases, strict=True)]
    same_rows(overdrafts.overdraft_check(spark.createDataFrame(landed, LANDED), books), expected)


@pytest.mark.parametrize("busy", [0, 20])
def test_equals_a_plain_sum_whether_or_not_busy_accounts_are_split_off(spark, monkeypatch, busy):
    monkeypatch.setattr(overdrafts, "MOST_BUSY_ACCOUNTS", busy)
    rng = random.Random(busy)
    accounts = [0] * 20 + list(range(1, 40))
    books = [(rng.choice(accounts), Decimal(rng.randint(-900, 900)) / 100, _day(rng.randint(0, 30))) for _ in range(800)]
    landed = [("f", n, rng.choice(accounts), Decimal(rng.randint(-900, 900)) / 100, _day(rng.randint(0, 30))) for n in range(300)]
    expected = []
    for row in landed:
        before = sum((amount for i, amount, day in books if i == row[2] and day < row[4]), Decimal(0))
        expected.append((*row, float(before), row[3] < 0 and row[3] + before < 0))
    same_rows(overdrafts.overdraft_check(spark.createDataFrame(landed, LANDED), spark.createDataFrame(books, BOOKS)), expected)


def test_empty_tables(spark):
    landed, books = spark.createDataFrame([], LANDED), spark.createDataFrame([], BOOKS)
    assert overdrafts.overdraft_check(landed, books).collect() == []
