"""Clients behind accounts and their scores, on made-up holders."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.ranks import values_at_shares
from ledgerspark.plans import clients
from tests.compare import same_rows

ACCOUNTS = "id long, age int, country string, first_name string, last_name string"
TX = "id long, account_type string, amount decimal(18,2), country string, transaction_date date"


def _tx(spark, *rows):
    return spark.createDataFrame([(i, "Personal", a and Decimal(a), "VD", d) for i, a, d in rows], TX)


def test_one_client_however_the_name_is_written(spark):
    people = [
        (5, 30, "VD", "René", "Weiß"),
        (3, 30, "vd ", " RENÉ", "WEISS"),
        (9, 31, "VD", "René", "Weiß"),
        (4, 30, "VD", "Re né", "Weiß"),
        (6, None, "VD", "Ana", "A"),
        (7, None, "VD", "Ana", "A"),
        (8, 20, "VD", "  ", "A"),
        (1, 20, "VD", "", "A"),
    ]
    tx = _tx(spark, (5, "1.10", None), (5, "1.10", None), (3, "-0.10", None), (3, None, None), (7, "4.00", None), (99, "5.00", None))
    expected = [(5, 3, 2, 2.1), (3, 3, 2, 2.1), (9, 9, 1, 0.0), (4, 4, 1, 0.0), (6, 6, 1, 0.0), (7, 7, 1, 4.0), (8, 8, 1, 0.0), (1, 1, 1, 0.0)]
    same_rows(clients.client_view(tx, spark.createDataFrame(people, ACCOUNTS)), expected)


@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 1000])
def test_cuts_equal_those_of_a_sorted_list(spark, n):
    rng = random.Random(n)
    # A third of the values are equal.
    values = [5 if rng.random() < 0.3 else rng.randint(0, 400) for _ in range(n)]
    cuts = values_at_shares(spark.createDataFrame([(v,) for v in [*values, None]], "v int"), "v", 5)
    ordered = sorted(values)
    assert cuts == [ordered[-(-k * n // 5) - 1] if n else None for k in range(1, 5)]


def test_scores_count_the_holders_below(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "1.00", "-1.00", "2.50", "-9.00"]), dt.date(2021, 1, rng.randint(1, 9))) for i in range(1, 24) for _ in range(rng.randint(1, 4))]
    tx = _tx(spark, *rows, (1, "100.00", None), (500, "100.00", dt.date(2022, 1, 1)))
    accounts = spark.createDataFrame([(i, 30, "VD", "A", "B") for i in range(1, 30)], ACCOUNTS)
    scores = clients.account_value_scores(tx, accounts).collect()
    assert sorted(r["id"] for r in scores) == list(range(1, 24))
    for column, score in (("last_date", "recency"), ("transactions", "frequency"), ("turnover", "money")):
        for row in scores:
            assert row[score] == 1 + 5 * sum(other[column] < row[column] for other in scores) // len(scores)
    swapped = clients.account_value_scores(tx.withColumn("amount", (-F.col("amount")).cast("decimal(18,2)")), accounts)
    same_rows(swapped, scores)


def test_no_transactions(spark):
    accounts = spark.createDataFrame([(1, 30, "VD", "A", "B")], ACCOUNTS)
    assert clients.account_value_scores(_tx(spark), accounts).collect() == []
    same_rows(clients.client_view(_tx(spark), accounts), [(1, 1, 1, 0.0)])
    assert clients.client_view(_tx(spark), accounts.limit(0)).collect() == []
