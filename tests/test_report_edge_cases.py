"""Reports on small hand-made ledgers with the awkward cases, in both forms.

Every case runs the DataFrame form and the SQL form of a report and expects
the same rows from both.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerspark.plans import reports
from ledgerspark.plans.catalog import build_report, report_by_name, run_sql, sql_text
from ledgerspark.sources.tables import ledger_from_frames, load_ledger
from tests.compare import same_rows, spark_rows

ACCOUNTS = "id long, age int, country string, first_name string, last_name string"
TX = "id long, account_type string, amount double, country string, transaction_date string"
COUNTRIES = "abbreviation string, country_full_name string"


def make_ledger(spark, accounts, tx, countries=(("VD", "Valdoria"), ("KE", "Kestrel Isles"))):
    return ledger_from_frames(
        spark.createDataFrame(list(accounts), ACCOUNTS),
        spark.createDataFrame(list(tx), TX),
        spark.createDataFrame(list(countries), COUNTRIES),
    )


def both_forms(ledger, name, expected, ordered=False, sql_name=None):
    report = report_by_name(name)
    same_rows(build_report(ledger, report, "df"), expected, ordered=ordered)
    sql_report = report_by_name(sql_name or name, "sql")
    same_rows(build_report(ledger, sql_report, "sql"), expected, ordered=ordered)


def test_age_range_ends_included(spark):
    # Made-up holders aged 17, 18, 30, 31 and unknown.
    accounts = [(1, 17, "VD", "A", "a"), (2, 18, "VD", "B", "b"), (3, 30, "VD", "C", "c"), (4, 31, "VD", "D", "d"), (5, None, "VD", "E", "e")]
    ledger = make_ledger(spark, accounts, [])
    both_forms(ledger, "accounts_in_age_range", [(2, "B", "b", 18, "VD"), (3, "C", "c", 30, "VD")])
    both_forms(ledger, "distinct_full_names", [("B b",), ("C c",)])


def test_violations_keep_transaction_grain(spark):
    accounts = [(1, 25, "VD", "Young", "Y"), (2, 26, "KE", "Old", "O")]
    tx = [(1, "Professional", 5.0, "KE", "2021-01-01")] * 2 + [(2, "Professional", 5.0, "VD", "2021-01-01")] * 2 + [
        (1, "professional", 1.0, "VD", "2021-01-02")
    ]
    ledger = make_ledger(spark, accounts, tx)
    row = (1, "Young", "Y", 25, "VD", 1, 5.0, "Professional", dt.date(2021, 1, 1))
    both_forms(ledger, "invalid_account_transactions", [row, row])


def test_distinct_versus_row_counts_per_type(spark):
    accounts = [(1, 40, "VD", "A", "a")]
    tx = [(1, "Personal", 1.0, "VD", "2021-01-01"), (1, "Personal", 2.0, "VD", "2021-01-02"), (1, "Business", 3.0, "VD", "2021-01-03")]
    ledger = make_ledger(spark, accounts, tx)
    both_forms(ledger, "account_type_counts", [("Personal", 1), ("Business", 1)])
    both_forms(ledger, "transaction_type_counts", [("Personal", 2), ("Business", 1)])
    both_forms(ledger, "account_overview", [(1, "A", "a", 40, "Valdoria", "Personal", 3.0), (1, "A", "a", 40, "Valdoria", "Business", 3.0)])


def test_signs_zero_null_and_unknown_ids(spark):
    accounts = [(1, 40, "VD", "Neg", "n"), (2, 40, "VD", "Zero", "z"), (3, 40, "VD", "Nul", "u"), (4, 40, "ZZ", "Far", "f"), (5, 40, "VD", "Idle", "i")]
    tx = [
        (1, "Personal", -1.0, "VD", "2021-03-01"),
        (1, "Personal", -2.5, "VD", "2020-03-01"),
        (2, "Personal", 0.0, "VD", "2021-03-01"),
        (3, "Personal", None, "VD", "2021-03-01"),
        (4, "Personal", 10.0, "VD", "2021-03-01"),
        (99, "Personal", 7.0, "VD", "2021-03-01"),
        (None, None, 1.0, "VD", "2021-03-01"),
    ]
    ledger = make_ledger(spark, accounts, tx)
    both_forms(
        ledger,
        "account_balances",
        [(1, dt.date(2021, 3, 1), -3.5), (2, dt.date(2021, 3, 1), 0.0), (3, dt.date(2021, 3, 1), None),
         (4, dt.date(2021, 3, 1), 10.0), (99, dt.date(2021, 3, 1), 7.0), (None, dt.date(2021, 3, 1), 1.0)],
    )
    both_forms(
        ledger,
        "expenses_and_earnings",
        [(1, "Neg", "n", 3.5, 0.0), (2, "Zero", "z", 0.0, 0.0), (3, "Nul", "u", 0.0, 0.0), (4, "Far", "f", 0.0, 10.0)],
    )
    both_forms(ledger, "top_earners", [(4, 10.0), (99, 7.0), (None, 1.0)], ordered=True)
    both_forms(ledger, "richest_per_country", [("Zero", "z", 0.0, "Valdoria")])
    fixed = report_by_name("earnings_pivot_fixed", "sql")
    zeros = [0.0] * 11
    fixed_rows = [(2, *zeros), (4, *zeros[:-1], 10.0), (99, *zeros[:-1], 7.0), (None, *zeros[:-1], 1.0)]
    same_rows(build_report(ledger, fixed, "sql"), fixed_rows)
    dynamic = build_report(ledger, report_by_name("earnings_pivot_dynamic"), "df")
    assert dynamic.columns == ["id", "2020", "2021"]
    same_rows(dynamic, [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 0.0), (4, 0.0, 10.0), (99, 0.0, 7.0), (None, 0.0, 1.0)])


def test_null_type_and_excluded_type(spark):
    accounts = [(1, 40, "VD", "A", "a")]
    tx = [(1, None, 1.0, "VD", "2021-01-01"), (1, "Professional", 1.0, "VD", "2021-01-01"), (1, "professional", 1.0, "VD", "2021-01-01"), (1, "Personal", 1.0, "VD", "2021-01-01")]
    ledger = make_ledger(spark, accounts, tx)
    both_forms(ledger, "account_type_counts", [(None, 1), ("Professional", 1), ("professional", 1), ("Personal", 1)])
    both_forms(ledger, "transaction_counts_excluding_type", [(1, "A", "a", 2)])


def test_name_pairs_and_null_first_name(spark):
    # Made-up names: ("A B", "C") and ("A", "B C") join to the same text.
    accounts = [(1, 20, "VD", "A B", "C"), (2, 20, "VD", "A", "B C")] + [(10 + i, 50, "VD", None, "x") for i in range(5)] + [
        (20, 50, "VD", "Z", "z"), (21, 50, "VD", "Y", "y"), (22, 50, "VD", "Y", "w")
    ]
    ledger = make_ledger(spark, accounts, [])
    both_forms(ledger, "distinct_full_names", [("A B C",)])
    both_forms(ledger, "distinct_clients_sorted", [("Z", "z"), ("Y", "w"), ("Y", "y"), ("A B", "C"), ("A", "B C"), (None, "x")], ordered=True)
    both_forms(ledger, "top_first_names", [("Y", 2), ("A", 1), ("A B", 1), ("Z", 1), (None, 0)], ordered=True)


def test_ties_go_to_lower_id(spark):
    accounts = [(7, 40, "VD", "Second", "s"), (3, 40, "VD", "First", "f"), (5, 40, "KE", "Only", "o")]
    tx = [(7, "Personal", 5.0, "VD", "2021-01-01"), (3, "Personal", 5.0, "VD", "2021-01-01"), (5, "Personal", None, "VD", "2021-01-01")]
    ledger = make_ledger(spark, accounts, tx)
    both_forms(ledger, "richest_per_country", [("First", "f", 5.0, "Valdoria"), ("Only", "o", None, "Kestrel Isles")])
    both_forms(ledger, "top_earners", [(3, 5.0), (7, 5.0)], ordered=True)


def test_half_cent_means_and_year_edges(spark):
    accounts = [(1, 40, "VD", "A", "a")]
    tx = [
        (1, "Personal", 1.00, "VD", "2021-01-01"),
        (1, "Personal", 1.01, "VD", "2021-12-31"),
        (1, "Personal", 50.0, "VD", "2020-12-31"),
        (1, "Personal", 50.0, "VD", "2022-01-01"),
        (1, "Personal", 50.0, "VD", None),
        (1, "Personal", 50.0, "VD", "2021-02-30"),
        (2, "Personal", -1.00, "VD", " 2021-06-01 "),
        (2, "Personal", -1.01, "VD", "2021-06-02"),
    ]
    ledger = make_ledger(spark, accounts, tx)
    both_forms(ledger, "avg_amount_in_year", [(1, 1.01), (2, -1.01)])
    dynamic = build_report(ledger, report_by_name("earnings_pivot_dynamic"), "df")
    assert dynamic.columns == ["id", "2020", "2021", "2022"]


def test_years_from_stored_dates_equal_years_from_typed_dates(spark, odd):
    # Made-up dates: a year seen only in an impossible or badly written date is not a year of the data.
    tx = [(1, "Personal", 1.0, "VD", text) for text in ("2019-02-30", "2018/01/01", " 2017-05-05", "2016-1-1", "n/a", "", None, "2015-12-31")]
    ledger = make_ledger(spark, [(1, 40, "VD", "A", "a")], tx)
    assert reports.booking_years_of_feed(ledger.raw_transactions) == reports.booking_years(ledger.transactions) == [2015, 2017]
    stored = load_ledger(spark, odd)
    assert reports.booking_years_of_feed(stored.raw_transactions) == reports.booking_years(stored.transactions)


@pytest.mark.parametrize("name", ["account_type_counts", "account_balances", "top_first_names", "richest_per_country"])
def test_forms_agree_on_odd_tables(spark, odd, name):
    ledger = load_ledger(spark, odd)
    report = report_by_name(name)
    same_rows(build_report(ledger, report, "sql"), spark_rows(build_report(ledger, report, "df")), ordered=name == "top_first_names")


PARAMETERISED = [
    ("accounts_in_age_range", {"low": 20, "high": 40}, lambda l: reports.accounts_in_age_range(l.accounts, 20, 40), False),
    ("distinct_full_names", {"low": 40, "high": 60}, lambda l: reports.distinct_full_names(l.accounts, 40, 60), False),
    ("transaction_counts_excluding_type", {"account_type": "Business"}, lambda l: reports.transaction_counts_excluding_type(l.transactions, l.accounts, "Business"), False),
    ("top_first_names", {"top_names": 3}, lambda l: reports.top_first_names(l.accounts, 3), True),
    ("avg_amount_in_year", {"year": 2019}, lambda l: reports.avg_amount_in_year(l.transactions, 2019), False),
    ("top_earners", {"top_accounts": 4}, lambda l: reports.top_earners(l.transactions, 4), True),
    ("invalid_account_transactions", {"account_type": "Business", "min_age": 30}, lambda l: reports.invalid_account_transactions(l.transactions, l.accounts, "Business", 30), False),
]


@pytest.mark.parametrize("name,args,build,ordered", PARAMETERISED, ids=[p[0] for p in PARAMETERISED])
def test_sql_parameters_match_dataframe_arguments(spark, sf0001, name, args, build, ordered):
    ledger = load_ledger(spark, sf0001)
    report = report_by_name(name)
    via_sql = run_sql(ledger, sql_text(report.sql_file), args)
    same_rows(via_sql, spark_rows(build(ledger)), ordered=ordered)
