"""Reports and checks on one small ledger, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerspark.plans import insights, quality
from ledgerspark.sources.tables import ledger_from_frames
from tests.compare import same_rows

ACCOUNTS = "id long, age int, country string, first_name string, last_name string"
TX = "id long, account_type string, amount double, country string, transaction_date string"

# Made-up holders: one with a lower-case country, one without any transaction.
HOLDERS = [
    (1, 25, "VD", "Ana", "A"),
    (2, 40, "VD", "Ana", "B"),
    (3, 17, "KE", "Bo", "C"),
    (4, 50, "vd", " Bo", "D"),
    (5, 33, None, None, "E"),
]
# A repeated row, a padded type, an impossible date, NULLs in every column and an id without a holder.
FEED = [
    (1, "Personal", 10.0, "VD", "2021-01-05"),
    (1, "Personal", 10.0, "VD", "2021-01-05"),
    (1, "Professional", -4.0, "KE", "2020-03-01"),
    (2, "Personal", 20.0, "KE", "2021-01-05"),
    (2, "Business ", -4.0, "VD", "2021-02-30"),
    (3, "Professional", 7.5, None, "2020-12-31"),
    (3, "Business", None, "KE", None),
    (4, "Personal", -1.0, "vd", "2020-06-01"),
    (9, "Personal", 3.0, "VD", "2021-05-05"),
    (None, None, 2.0, "VD", "2021-05-05"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    countries = spark.createDataFrame([("VD", "Valdoria"), ("KE", "Kestrel Isles")], "abbreviation string, country_full_name string")
    return ledger_from_frames(spark.createDataFrame(HOLDERS, ACCOUNTS), spark.createDataFrame(FEED, TX), countries)


def test_quality_checks(spark, ledger):
    raw, accounts = spark.createDataFrame(FEED, TX), ledger.accounts
    same_rows(quality.transaction_quality_report(raw, accounts), [(issue, 1) for issue in quality.QUALITY_ISSUES])
    same_rows(quality.orphan_transactions(ledger.transactions, accounts), [(9, 1, 3.0)])
    same_rows(quality.unknown_country_accounts(accounts, ledger.country_lookup), [(4, "vd"), (5, None)])
    same_rows(quality.duplicate_transaction_rows(raw), [(*FEED[0], 2)])
    same_rows(quality.dormant_accounts(accounts, ledger.transactions), [HOLDERS[4]])


def test_key_check_lists_or_fails(spark, ledger):
    same_rows(quality.account_key_check(ledger.accounts, fail=True), [])
    repeated = spark.createDataFrame([*HOLDERS, HOLDERS[0]], ACCOUNTS)
    same_rows(quality.account_key_check(repeated), [(1, 2)])
    with pytest.raises(quality.KeyViolationError, match=r"\(1, 2\)"):
        quality.account_key_check(repeated, fail=True)


def test_reports_per_year(ledger):
    tx, accounts = ledger.transactions, ledger.accounts
    same_rows(
        insights.yearly_expenses_and_earnings(tx, accounts),
        [(1, 2021, "Ana", "A", 0.0, 20.0), (1, 2020, "Ana", "A", 4.0, 0.0), (2, 2021, "Ana", "B", 0.0, 20.0), (3, 2020, "Bo", "C", 0.0, 7.5), (4, 2020, " Bo", "D", 1.0, 0.0)],
    )
    same_rows(insights.expenses_pivot_fixed(tx, (2020, 2021)), [(1, 4.0, 0.0), (2, 0.0, 0.0), (4, 1.0, 0.0)])
    same_rows(
        insights.avg_amount_per_year(tx),
        [(1, 2021, 10.0), (1, 2020, -4.0), (2, 2021, 20.0), (3, 2020, 7.5), (4, 2020, -1.0), (9, 2021, 3.0), (None, 2021, 2.0)],
    )
    same_rows(
        insights.transactions_by_year_and_type(tx),
        [(2021, "Personal", 4, 43.0, 3), (2020, "Professional", 2, 3.5, 2), (None, "Business ", 1, -4.0, 1), (None, "Business", 1, None, 1), (2020, "Personal", 1, -1.0, 1), (2021, None, 1, 2.0, 0)],
    )
    same_rows(insights.account_balances_as_of(tx), [(1, dt.date(2020, 3, 1), -4.0), (3, dt.date(2020, 12, 31), 7.5), (4, dt.date(2020, 6, 1), -1.0)])


def test_reports_per_country(ledger):
    tx, accounts, countries = ledger.transactions, ledger.accounts, ledger.country_lookup
    same_rows(insights.balance_per_country(tx, accounts, countries), [("VD", "Valdoria", 2, 32.0), ("KE", "Kestrel Isles", 1, 7.5)])
    same_rows(insights.account_type_mix_per_country(tx, accounts), [("VD", 2, 1, 0), ("KE", 0, 1, 1), ("vd", 1, 0, 0)])
    # Both holders in Valdoria have 16.0.
    same_rows(
        insights.top_balances_per_country(tx, accounts, countries, 2),
        [("Valdoria", 1, 1, "Ana", "A", 16.0), ("Valdoria", 2, 2, "Ana", "B", 16.0), ("Kestrel Isles", 1, 3, "Bo", "C", 7.5)],
    )
    same_rows(insights.top_first_names_per_country(accounts, countries), [("Valdoria", 1, "Ana", 2), ("Kestrel Isles", 1, "Bo", 1)])
    same_rows(insights.cross_border_transactions(tx, accounts), [(1, 1, -4.0, 1), (2, 1, 20.0, 1)])


def test_reports_per_account(ledger):
    tx, accounts = ledger.transactions, ledger.accounts
    same_rows(
        insights.latest_transaction_per_account(tx, accounts),
        [
            (1, "Ana", "A", dt.date(2021, 1, 5), 10.0, "Personal", "VD"),
            (2, "Ana", "B", dt.date(2021, 1, 5), 20.0, "Personal", "KE"),
            (3, "Bo", "C", dt.date(2020, 12, 31), 7.5, "Professional", None),
            (4, " Bo", "D", dt.date(2020, 6, 1), -1.0, "Personal", "vd"),
        ],
    )
    same_rows(insights.top_spenders(tx), [(1, 4.0), (2, 4.0), (4, 1.0)], ordered=True)
    same_rows(insights.most_active_accounts(tx, 3), [(1, 3, 0.3), (2, 2, 0.2), (3, 2, 0.2)], ordered=True)
    same_rows(insights.balance_by_type_pivot(tx, accounts), [(1, 20.0, -4.0, 0.0), (2, 20.0, 0.0, 0.0), (3, 0.0, 7.5, 0.0), (4, -1.0, 0.0, 0.0)])
    same_rows(insights.invalid_accounts_summary(tx, accounts), [(1, "Ana", "A", 25, "VD", 1, -4.0), (3, "Bo", "C", 17, "KE", 1, 7.5)])
