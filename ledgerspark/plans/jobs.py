"""Runnable jobs: each takes a ``SparkSession`` and the folder (URI) holding the
stored tables, loads what it needs and returns the result as a DataFrame.

These are the entry points a scheduler or a notebook calls; the functions
they wrap take DataFrames and can be composed freely.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.plans import behaviour, cleaning, clients, estimates, export, insights, landing, lapse_risk, nightly, overdrafts, privacy, quality, reconciliation, reports, restatement, stored_balances
from ledgerspark.sources import landed, schemas
from ledgerspark.sources.tables import STORED_SCHEMAS, conform, load_ledger, read_table
from ledgerspark.sources.workdir import run_dir


def _ledger(spark: SparkSession, source: str):
    """The typed ledger for one DataFrame job (SQL views are registered when SQL runs)."""
    return load_ledger(spark, source, register_views=False)


# --- The typed ledger -------------------------------------------------------


def load_typed_transactions(spark: SparkSession, source: str) -> DataFrame:
    """The transactions under the declared schema (all three tables are loaded
    and registered for SQL as accounts, transactions, country_abbreviation)."""
    return load_ledger(spark, source).transactions


# --- The sixteen numbered reports (DataFrame form) ---------------------------


def account_type_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct accounts with at least one transaction of each account type."""
    return reports.account_type_counts(_ledger(spark, source).transactions)


def account_balances(spark: SparkSession, source: str) -> DataFrame:
    """Each account's balance (sum of its amounts) and latest booking date."""
    return reports.account_balances(_ledger(spark, source).transactions)


def accounts_in_age_range(spark: SparkSession, source: str) -> DataFrame:
    """Holders aged 18 to 30, both ends included."""
    return reports.accounts_in_age_range(_ledger(spark, source).accounts)


def transaction_counts_excluding_type(spark: SparkSession, source: str) -> DataFrame:
    """Each holder's number of transactions other than Professional ones, with names."""
    ledger = _ledger(spark, source)
    return reports.transaction_counts_excluding_type(ledger.transactions, ledger.accounts)


def top_first_names(spark: SparkSession, source: str) -> DataFrame:
    """The five most frequent first names among holders, ties by name."""
    return reports.top_first_names(_ledger(spark, source).accounts)


def expenses_and_earnings(spark: SparkSession, source: str) -> DataFrame:
    """Each holder's lifetime expenses (as a positive number) and earnings, with names."""
    ledger = _ledger(spark, source)
    return reports.expenses_and_earnings(ledger.transactions, ledger.accounts)


def earnings_pivot_dynamic(spark: SparkSession, source: str) -> DataFrame:
    """Earnings per account, one column per booking year found in the data, zeros in gaps."""
    ledger = _ledger(spark, source)
    return reports.earnings_pivot_dynamic(ledger.transactions, reports.booking_years_of_feed(ledger.raw_transactions))


def earnings_pivot_fixed(spark: SparkSession, source: str) -> DataFrame:
    """Non-negative totals per account for the years 2011 to 2021, zeros in gaps."""
    return reports.earnings_pivot_fixed(_ledger(spark, source).transactions)


def distinct_full_names(spark: SparkSession, source: str) -> DataFrame:
    """Distinct 'first last' names of holders aged 18 to 30."""
    return reports.distinct_full_names(_ledger(spark, source).accounts)


def avg_amount_in_year(spark: SparkSession, source: str) -> DataFrame:
    """Each account's mean signed amount in 2021, rounded to cents."""
    return reports.avg_amount_in_year(_ledger(spark, source).transactions)


def top_earners(spark: SparkSession, source: str) -> DataFrame:
    """The ten accounts with the largest sum of positive amounts."""
    return reports.top_earners(_ledger(spark, source).transactions)


def distinct_clients_sorted(spark: SparkSession, source: str) -> DataFrame:
    """Distinct holder name pairs, first name descending."""
    return reports.distinct_clients_sorted(_ledger(spark, source).accounts)


def richest_per_country(spark: SparkSession, source: str) -> DataFrame:
    """The holder with the largest balance in each holder country, with the country's name."""
    ledger = _ledger(spark, source)
    return reports.richest_per_country(ledger.transactions, ledger.accounts, ledger.country_lookup)


def invalid_account_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Every Professional transaction of a holder younger than 26 (a rule violation)."""
    ledger = _ledger(spark, source)
    return reports.invalid_account_transactions(ledger.transactions, ledger.accounts)


def account_overview(spark: SparkSession, source: str) -> DataFrame:
    """Balance per account and account type, with holder details and country name."""
    ledger = _ledger(spark, source)
    return reports.account_overview(ledger.transactions, ledger.accounts, ledger.country_lookup)


def transaction_type_counts(spark: SparkSession, source: str) -> DataFrame:
    """Number of transactions of each account type (every row counts)."""
    return reports.transaction_type_counts(_ledger(spark, source).transactions)


# --- Data-quality checks -----------------------------------------------------


def transaction_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """How many feed rows break each documented expectation, one row per issue."""
    ledger = _ledger(spark, source)
    return quality.transaction_quality_report(ledger.raw_transactions, ledger.accounts)


def orphan_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Feed ids with no account, with their rows and money."""
    ledger = _ledger(spark, source)
    return quality.orphan_transactions(ledger.transactions, ledger.accounts)


def unknown_country_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Accounts whose country matches no abbreviation exactly."""
    ledger = _ledger(spark, source)
    return quality.unknown_country_accounts(ledger.accounts, ledger.country_lookup)


def duplicate_transaction_rows(spark: SparkSession, source: str) -> DataFrame:
    """Feed rows delivered more than once, with their number of copies."""
    return quality.duplicate_transaction_rows(_ledger(spark, source).raw_transactions)


def account_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Account ids held by more than one row (empty when the key holds)."""
    return quality.account_key_check(_ledger(spark, source).accounts)


def dormant_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Accounts with no transaction in the feed."""
    ledger = _ledger(spark, source)
    return quality.dormant_accounts(ledger.accounts, ledger.transactions)


def first_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """First names written in more than one way (case, spaces, Unicode form)."""
    return quality.first_name_variants(_ledger(spark, source).accounts)


def last_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Last names written in more than one way (case, spaces, Unicode form)."""
    return quality.last_name_variants(_ledger(spark, source).accounts)


def country_code_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Accounts with an unknown country code and the abbreviation it means once trimmed and upper-cased."""
    ledger = _ledger(spark, source)
    return quality.country_code_repairs(ledger.accounts, ledger.country_lookup)


# --- Further reports -----------------------------------------------------------


def yearly_expenses_and_earnings(spark: SparkSession, source: str) -> DataFrame:
    """Each holder's expenses and earnings per booking year."""
    ledger = _ledger(spark, source)
    return insights.yearly_expenses_and_earnings(ledger.transactions, ledger.accounts)


def expenses_pivot_fixed(spark: SparkSession, source: str) -> DataFrame:
    """Expenses per account for the years 2011 to 2021, zeros in gaps."""
    return insights.expenses_pivot_fixed(_ledger(spark, source).transactions)


def balance_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Total balance and number of holders per holder country."""
    ledger = _ledger(spark, source)
    return insights.balance_per_country(ledger.transactions, ledger.accounts, ledger.country_lookup)


def account_type_mix_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Distinct accounts holding each account type, per holder country."""
    ledger = _ledger(spark, source)
    return insights.account_type_mix_per_country(ledger.transactions, ledger.accounts)


def top_balances_per_country(spark: SparkSession, source: str) -> DataFrame:
    """The three holders with the largest balances in each holder country, ranked."""
    ledger = _ledger(spark, source)
    return insights.top_balances_per_country(ledger.transactions, ledger.accounts, ledger.country_lookup)


def top_first_names_per_country(spark: SparkSession, source: str) -> DataFrame:
    """The three most frequent first names in each holder country."""
    ledger = _ledger(spark, source)
    return insights.top_first_names_per_country(ledger.accounts, ledger.country_lookup)


def avg_amount_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Each account's mean signed amount for every booking year it is active in."""
    return insights.avg_amount_per_year(_ledger(spark, source).transactions)


def latest_transaction_per_account(spark: SparkSession, source: str) -> DataFrame:
    """Each holder's most recent transaction in full, with names."""
    ledger = _ledger(spark, source)
    return insights.latest_transaction_per_account(ledger.transactions, ledger.accounts)


def transactions_by_year_and_type(spark: SparkSession, source: str) -> DataFrame:
    """Transactions, money and distinct accounts per booking year and account type."""
    return insights.transactions_by_year_and_type(_ledger(spark, source).transactions)


def top_spenders(spark: SparkSession, source: str) -> DataFrame:
    """The ten accounts with the largest total expenses."""
    return insights.top_spenders(_ledger(spark, source).transactions)


def cross_border_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Per holder, transactions booked outside the holder's own country."""
    ledger = _ledger(spark, source)
    return insights.cross_border_transactions(ledger.transactions, ledger.accounts)


def account_balances_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Balances and latest dates counting only rows booked up to the end of 2020."""
    return insights.account_balances_as_of(_ledger(spark, source).transactions)


def balance_by_type_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Each holder's balance per account type, side by side."""
    ledger = _ledger(spark, source)
    return insights.balance_by_type_pivot(ledger.transactions, ledger.accounts)


def most_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """The ten accounts with the most transactions and their share of all rows."""
    return insights.most_active_accounts(_ledger(spark, source).transactions)


def invalid_accounts_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per holder under 26, the number and total of their Professional transactions."""
    ledger = _ledger(spark, source)
    return insights.invalid_accounts_summary(ledger.transactions, ledger.accounts)


# --- Landed transaction files ------------------------------------------------


def _landed_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "txn_csv_lines")


def csv_import_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Parse the landed lines, write the accepted rows and the quarantine as
    Parquet tables under a fresh run folder, and return the accepted table."""
    accepted, _ = landed.import_landed_lines(_landed_lines(spark, source), f"{run_dir(spark, 'csv-import')}/lines")
    return accepted


def csv_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Landed lines the import rejects, with the first reason each fails."""
    return landed.rejected_lines(landed.parse_landed_lines(_landed_lines(spark, source)))


def relanded_files(spark: SparkSession, source: str) -> DataFrame:
    """Landed files that repeat an earlier-landed file line for line."""
    return landing.relanded_files(_landed_lines(spark, source))


def late_landed_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Imported transactions that landed more than seven days after their booking date."""
    accepted = landed.accepted_transactions(landed.parse_landed_lines(_landed_lines(spark, source)))
    return landing.late_landed_transactions(accepted)


def landing_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Accepted lines per landing day, with the median and 90th percentile of days since booking."""
    return landing.landing_delay_profile(_landed_lines(spark, source))


def overdraft_check(spark: SparkSession, source: str) -> DataFrame:
    """Every imported transaction with its account's balance before that day, and whether it overdraws it."""
    return overdrafts.overdraft_check(csv_import_transactions(spark, source), _ledger(spark, source).transactions)


# --- Reconciliation ----------------------------------------------------------


def _feed_and_extract(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    def stored(name: str) -> DataFrame:
        return conform(read_table(spark, source, name, schema=STORED_SCHEMAS[name]), schemas.RAW_TRANSACTIONS)

    feed, extract = stored("account_txns"), stored("txn_redelivery")
    return feed, extract


def extract_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Rows whose copies differ between the feed's 2021 slice and the redelivered extract."""
    return reconciliation.extract_reconciliation(*_feed_and_extract(spark, source))


def balance_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """2021 balances that differ between the feed and the redelivered extract."""
    return reconciliation.balance_reconciliation(*_feed_and_extract(spark, source))


def balance_difference_explained(spark: SparkSession, source: str) -> DataFrame:
    """Differing 2021 balances, split into amounts due to amended, missing and new rows."""
    return reconciliation.balance_difference_explained(*_feed_and_extract(spark, source))


def written_report_check(spark: SparkSession, source: str) -> DataFrame:
    """Write the 2021 balance table of the feed (actual) and of the extract
    (expected) as CSV folders, read both back with inferred types and return
    their multiset difference; ``reconciliation.check_written_report`` is the
    form that fails on a difference."""
    feed, extract = _feed_and_extract(spark, source)
    target = run_dir(spark, "report-check")
    reconciliation.write_slice_balances(feed, f"{target}/actual")
    reconciliation.write_slice_balances(extract, f"{target}/expected")
    diff = reconciliation.written_report_diff(spark, f"{target}/actual", f"{target}/expected")
    return diff.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("balance").cast("double").alias("balance"),
        "total_actual",
        "total_expected",
    )


def redelivery_amount_changes(spark: SparkSession, source: str) -> DataFrame:
    """Feed amounts the redelivered extract amends, paired with the new amounts."""
    return reconciliation.redelivery_amount_changes(*_feed_and_extract(spark, source))


# --- Exports -------------------------------------------------------------------


def report_export_csv(spark: SparkSession, source: str) -> DataFrame:
    """Write all sixteen reports (DataFrame form) as CSV folders under a fresh run folder."""
    return export.report_export(_ledger(spark, source), run_dir(spark, "reports"), form="df", fmt="csv")


def report_export_parquet(spark: SparkSession, source: str) -> DataFrame:
    """Write all sixteen reports (DataFrame form) as Parquet folders under a fresh run folder."""
    return export.report_export(_ledger(spark, source), run_dir(spark, "reports"), form="df", fmt="parquet")


def sql_folder_export(spark: SparkSession, source: str) -> DataFrame:
    """Run the SQL report texts of groups 1 to 4 and write each result as CSV."""
    return export.sql_folder_export(_ledger(spark, source), run_dir(spark, "sql-reports"))


def export_tables_parquet(spark: SparkSession, source: str) -> DataFrame:
    """Convert the ledger's stored tables to Parquet folders under a fresh run folder."""
    return export.export_tables_parquet(spark, source, run_dir(spark, "tables"))


def csv_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """Write accounts as ';' CSV and read them back under the declared schema."""
    return export.csv_roundtrip(_ledger(spark, source).accounts, run_dir(spark, "accounts-csv"))


def sorted_clients_file_export(spark: SparkSession, source: str) -> DataFrame:
    """Write the distinct holder names, first name descending, as one ordered CSV file."""
    return export.sorted_clients_file_export(_ledger(spark, source).accounts, run_dir(spark, "clients-csv"))


# --- Estimates -------------------------------------------------------------------


def account_type_counts_approx(spark: SparkSession, source: str) -> DataFrame:
    """Distinct accounts per account type, estimated with HyperLogLog++."""
    return estimates.account_type_counts_approx(_ledger(spark, source).transactions)


def distinct_accounts_per_year_approx(spark: SparkSession, source: str) -> DataFrame:
    """Distinct active accounts per booking year, estimated with HyperLogLog++."""
    return estimates.distinct_accounts_per_year_approx(_ledger(spark, source).transactions)


def balance_percentiles_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Median and 90th percentile of holder balances per country, from a quantile sketch."""
    ledger = _ledger(spark, source)
    return estimates.balance_percentiles_per_country(ledger.transactions, ledger.accounts, ledger.country_lookup)


# --- Balance history, activity and age bands ----------------------------------


def monthly_balance_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Each account's month total and running balance for every month of its active span."""
    return insights.monthly_balance_snapshots(_ledger(spark, source).transactions)


def account_activity_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Per account, its active days and the longest quiet stretch between two of them."""
    return insights.account_activity_gaps(_ledger(spark, source).transactions)


def age_band_summary(spark: SparkSession, source: str) -> DataFrame:
    """Holders, transactions and money per holder age band."""
    ledger = _ledger(spark, source)
    return insights.age_band_summary(ledger.transactions, ledger.accounts)


# --- How accounts behave -------------------------------------------------------


def account_lapse_risk(spark: SparkSession, source: str) -> DataFrame:
    """The risk that a holder makes no transaction in 2021, learned from earlier years, and what happened."""
    ledger = _ledger(spark, source)
    return lapse_risk.account_lapse_risk(ledger.transactions, ledger.accounts)


def unusual_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Transactions more than three standard deviations from their account's mean amount."""
    return behaviour.unusual_transactions(_ledger(spark, source).raw_transactions)


def account_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Accounts first active in each year, and how many of them are active in every later year."""
    return behaviour.account_cohort_retention(_ledger(spark, source).transactions)


def client_view(spark: SparkSession, source: str) -> DataFrame:
    """Each account with the client who holds it, however the name is written, and the client's total balance."""
    ledger = _ledger(spark, source)
    return clients.client_view(ledger.transactions, ledger.accounts)


def account_value_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and with how much money each holder transacts."""
    ledger = _ledger(spark, source)
    return clients.account_value_scores(ledger.transactions, ledger.accounts)


# --- Nightly run, retention and sharing -----------------------------------------


def nightly_report_run(spark: SparkSession, source: str) -> DataFrame:
    """Turn all landed lines into a ledger, publish every report and return the account overview as published."""
    ledger, store = _ledger(spark, source), run_dir(spark, "nightly")
    nightly.nightly_report_run(_landed_lines(spark, source), ledger.accounts, ledger.countries, store)
    return nightly.published_overview(spark, store)


def retention_purge(spark: SparkSession, source: str) -> DataFrame:
    """Write the tables anew without transactions before 2017 and holders without newer ones; rows removed per table."""
    feed, extract = _feed_and_extract(spark, source)
    tables = {"account_txns": feed, "txn_redelivery": extract, "txn_csv_lines": _landed_lines(spark, source), "accounts": _ledger(spark, source).accounts}
    return privacy.retention_purge(tables, run_dir(spark, "purged"))


def shareable_ledger(spark: SparkSession, source: str) -> DataFrame:
    """The transactions with tokens for accounts and without holders who stand out.

    The secret behind the tokens is taken from the environment variable
    ``LEDGER_TOKEN_SECRET``. Without it, a random one is used for this result only.
    """
    ledger = _ledger(spark, source)
    secret = os.environ.get("LEDGER_TOKEN_SECRET", "").encode() or secrets.token_bytes(32)
    return privacy.shareable_ledger(ledger.raw_transactions, ledger.accounts, secret)


# --- Clean and restated ledgers --------------------------------------------------


def cleaned_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Write the repaired transactions, each once with its copies, and a quarantine; return the former."""
    ledger = _ledger(spark, source)
    return cleaning.cleaned_ledger(ledger.raw_transactions, ledger.accounts, run_dir(spark, "clean-ledger"))


def restated_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Store the feed by year, replace 2021 by the redelivered extract and return the ledger as stored."""
    return restatement.restated_ledger(*_feed_and_extract(spark, source), run_dir(spark, "restated"))


def refreshed_balances(spark: SparkSession, source: str) -> DataFrame:
    """Store all balances, bring them up to date with the redelivered 2021 and return them with what changed."""
    return stored_balances.refreshed_balances(*_feed_and_extract(spark, source), run_dir(spark, "balances"))


def restatement_impact(spark: SparkSession, source: str) -> DataFrame:
    """Rows of each numbered report before and after 2021 is restated, and how many differ."""
    _, extract = _feed_and_extract(spark, source)
    return restatement.restatement_impact(_ledger(spark, source), extract)
