"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import estimates, reports
from ledgerspark.sources.tables import load_ledger


@pytest.fixture(scope="module", params=["sf001", "odd"])
def ledger(request, spark):
    return load_ledger(spark, request.getfixturevalue(request.param))


def test_account_type_counts_within_five_percent(ledger):
    exact = {r["account_type"]: r["cnt"] for r in reports.account_type_counts(ledger.transactions).collect()}
    approx = {r["account_type"]: r["approx_accounts"] for r in estimates.account_type_counts_approx(ledger.transactions).collect()}
    assert set(exact) == set(approx)
    for key, count in exact.items():
        assert abs(approx[key] - count) <= 0.05 * count, key


def test_distinct_accounts_per_year_within_five_percent(ledger):
    tx = ledger.transactions.where(F.col("transaction_date").isNotNull())
    exact = {
        r["year"]: r["n"]
        for r in tx.groupBy(F.year("transaction_date").alias("year")).agg(F.count_distinct("id").alias("n")).collect()
    }
    approx = {r["year"]: r["approx_accounts"] for r in estimates.distinct_accounts_per_year_approx(ledger.transactions).collect()}
    assert set(exact) == set(approx)
    for year, count in exact.items():
        assert abs(approx[year] - count) <= 0.05 * count, year


def test_balance_percentiles_rank_error(ledger):
    balances = (
        reports.holder_balances(ledger.transactions, ledger.accounts, ledger.countries)
        .where(F.col("total_amount").isNotNull())
        .groupBy("country_full_name")
        .agg(F.sort_array(F.collect_list("total_amount")).alias("values"))
        .collect()
    )
    got = {r["country_full_name"]: r for r in estimates.balance_percentiles_per_country(
        ledger.transactions, ledger.accounts, ledger.countries).collect()}
    assert set(got) == {r["country_full_name"] for r in balances}
    for row in balances:
        values, n = row["values"], len(row["values"])
        est = got[row["country_full_name"]]
        assert est["accounts"] == n
        tolerance = max(1, math.floor(0.01 * n))
        for p, column in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est[column]]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance, (row["country_full_name"], column)
