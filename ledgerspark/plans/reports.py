"""The sixteen ledger reports, as DataFrame functions.

Each report takes the typed tables of a ``Ledger`` (see
``ledgerspark.sources.tables``) and returns a lazy DataFrame. The same reports
exist as Spark SQL texts in ``plans/sql``; both forms give the same rows.

Shared rules:

* values are compared exactly: ``'professional'`` is not ``'Professional'``;
* money is summed exactly (``DECIMAL(18,2)``, or BIGINT cents where one
  aggregation carries many conditional sums) and returned as DOUBLE;
* aggregation happens before any join, so a join sees one row per account,
  and the hot clearing account is collapsed by partial aggregation before
  the shuffle;
* the country lookup is the only table marked for broadcast (after a size
  check); ``accounts`` grows with the data and is joined however Spark's
  adaptive planner decides at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_booking_date, booking_year, year_bounds
from ledgerspark.functions.money import money_total, rounded_mean, sum_cents_where
from ledgerspark.operators.topk import top_k

DEFAULT_YEARS = tuple(range(2011, 2022))


def merged_transactions(tx: DataFrame) -> DataFrame:
    """The transactions with those of one account and type merged, earnings apart from the rest.

    A merged row has the sum of the amounts and the latest booking date. Balances,
    expenses, earnings, latest dates and distinct accounts stay the same; numbers of
    transactions and figures of a year do not. A NULL amount stays apart too.
    """
    merged = tx.groupBy("id", "account_type", (F.col("amount") > 0).alias("_earned")).agg(
        F.sum("amount").alias("amount"), F.max("transaction_date").alias("transaction_date")
    )
    return merged.drop("_earned")


def account_type_counts(tx: DataFrame) -> DataFrame:
    """Distinct accounts with at least one transaction of each type (1.1, also 3.3).

    NULL type is a group of its own; NULL ids are not counted; ids without an
    account count.
    """
    return tx.groupBy("account_type").agg(F.count_distinct("id").alias("cnt"))


def account_balances(tx: DataFrame) -> DataFrame:
    """Balance (sum of all amounts) and latest booking date per id (1.2)."""
    return tx.groupBy("id").agg(
        F.max("transaction_date").alias("latest_date"),
        money_total("amount").alias("balance"),
    )


def accounts_in_age_range(accounts: DataFrame, low: int = 18, high: int = 30) -> DataFrame:
    """Holders with ``low <= age <= high``; NULL ages excluded (2.1)."""
    return accounts.where(F.col("age").between(low, high)).select("id", "first_name", "last_name", "age", "country")


def _holder_names(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", "first_name", "last_name")


def transaction_counts_excluding_type(tx: DataFrame, accounts: DataFrame, account_type: str = "Professional") -> DataFrame:
    """Transactions per account other than one type, with the holder's name (2.2).

    NULL types are left out; ids without an account and accounts without
    such a transaction give no row.
    """
    counts = (
        tx.where(F.col("account_type").isNotNull() & (F.col("account_type") != F.lit(account_type)))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.join(_holder_names(accounts), "id").select("id", "first_name", "last_name", "cnt")


def top_first_names(accounts: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent first names; ties by name (2.3).

    A NULL name counts 0, so it never outranks a real one.
    """
    counts = accounts.groupBy("first_name").agg(F.count("first_name").alias("cnt"))
    return top_k(counts, [F.col("cnt").desc(), F.col("first_name").asc_nulls_last()], k)


def expenses_earnings_aggs() -> list:
    """Aggregations: expenses (sum of negative amounts, as a positive number) and earnings."""
    amount = F.col("amount")
    return [
        F.abs(sum_cents_where(amount < 0)).alias("expenses"),
        sum_cents_where(amount > 0).alias("earnings"),
    ]


def expenses_and_earnings(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lifetime expenses (as a positive number) and earnings per holder (2.4)."""
    totals = tx.groupBy("id").agg(*expenses_earnings_aggs())
    return totals.join(_holder_names(accounts), "id").select("id", "first_name", "last_name", "expenses", "earnings")


def _yearly_sums(years: Iterable[int], amount_filter) -> list:
    year = booking_year("transaction_date")
    return [sum_cents_where((year == y) & amount_filter).alias(str(y)) for y in years]


def booking_years(tx: DataFrame) -> list[int]:
    """The distinct calendar years with a valid booking date, ascending.

    Runs a small job; the result is bounded by the calendar, not the data.
    """
    rows = (
        tx.select(booking_year("transaction_date").alias("year"))
        .where(F.col("year").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(r["year"] for r in rows)


def booking_years_of_feed(raw_tx: DataFrame) -> list[int]:
    """The same years as ``booking_years``, found from the feed as delivered.

    The distinct stored date values are collapsed first (map-side, one row
    per value and task before the shuffle) and only those are parsed, instead
    of parsing every row's date to find a handful of years.
    """
    source_type = raw_tx.schema["transaction_date"].dataType
    values = raw_tx.select("transaction_date").distinct()
    return booking_years(values.select(as_booking_date(F.col("transaction_date"), source_type).alias("transaction_date")))


def earnings_pivot_dynamic(tx: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Earnings per account with one column per booking year found (2.5, DataFrame form).

    Every id present gets a row (NULL id too), zeros filling gaps. The years
    are discovered first (one small job) unless given; the pivot itself is
    one conditional sum per year in a single aggregation, one shuffle.
    """
    found = booking_years(tx) if years is None else sorted(years)
    aggs = _yearly_sums(found, F.col("amount") > 0)
    if not aggs:
        return tx.select("id").distinct()
    return tx.groupBy("id").agg(*aggs)


def earnings_pivot_fixed(tx: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Non-negative totals per account for a fixed list of years (2.5, SQL form).

    Only accounts with some ``amount >= 0`` appear; zeros fill gaps.
    """
    years = list(years)
    kept = tx.where(F.col("amount") >= 0)
    aggs = _yearly_sums(years, F.lit(True))
    if not aggs:
        return kept.select("id").distinct()
    return kept.groupBy("id").agg(*aggs)


def distinct_full_names(accounts: DataFrame, low: int = 18, high: int = 30) -> DataFrame:
    """Distinct ``'first last'`` strings of holders in an age range (3.1).

    Either part NULL makes the string NULL.
    """
    return (
        accounts.where(F.col("age").between(low, high))
        .select(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("first_last_concat"))
        .distinct()
    )


def avg_amount_in_year(tx: DataFrame, year: int = 2021) -> DataFrame:
    """Exact mean signed amount per id within one booking year, rounded to cents (3.2)."""
    start, end = year_bounds(year)
    return (
        tx.where((F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end)))
        .groupBy("id")
        .agg(rounded_mean("amount").alias("avg_amount"))
    )


def top_earners(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the largest sum of strictly positive amounts; ties by id (3.4)."""
    totals = tx.where(F.col("amount") > 0).groupBy("id").agg(money_total("amount").alias("total_amount"))
    return top_k(totals, [F.col("total_amount").desc(), F.col("id").asc_nulls_first()], k)


def distinct_clients_sorted(accounts: DataFrame) -> DataFrame:
    """Distinct name pairs, first name descending (NULL last), then last name (3.5)."""
    return (
        accounts.select("first_name", "last_name")
        .distinct()
        .orderBy(F.col("first_name").desc_nulls_last(), F.col("last_name").asc_nulls_first())
    )


def holder_balances(tx: DataFrame, accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """Balance of every account that has a transaction and a known country.

    Columns: id, first_name, last_name, country, country_full_name,
    total_amount. Countries match the lookup exactly; lower-case, padded,
    unknown and NULL countries drop out.
    """
    balances = tx.groupBy("id").agg(money_total("amount").alias("total_amount"))
    holders = accounts.select("id", "first_name", "last_name", "country").join(
        countries, F.col("country") == F.col("abbreviation")
    )
    return balances.join(holders, "id").select(
        "id", "first_name", "last_name", "country", "country_full_name", "total_amount"
    )


def richest_per_country(tx: DataFrame, accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """The holder with the largest balance in each holder country (4.1).

    NULL balances rank lowest and ties go to the lower id. The winner is
    found by a max over (balance, -id) per country: an aggregation, so every
    map task sends one candidate per country, however unevenly holders are
    spread over countries.
    """
    ranked_key = F.struct(F.col("total_amount"), (-F.col("id")).alias("neg_id"))
    winners = (
        holder_balances(tx, accounts, countries)
        .groupBy("country", "country_full_name")
        .agg(F.max_by(F.struct("first_name", "last_name", "total_amount"), ranked_key).alias("w"))
    )
    return winners.select(
        F.col("w.first_name").alias("first_name"),
        F.col("w.last_name").alias("last_name"),
        F.col("w.total_amount").alias("total_amount"),
        "country_full_name",
    )


def invalid_account_transactions(
    tx: DataFrame, accounts: DataFrame, account_type: str = "Professional", min_age: int = 26
) -> DataFrame:
    """Every transaction of a type (default Professional) by a holder under an age (4.2).

    One row per matching transaction row, repeated rows repeated, with the
    holder's details and both the account's and the transaction's id.
    """
    t = tx.where(F.col("account_type") == F.lit(account_type)).alias("t")
    a = accounts.where(F.col("age") < min_age).alias("a")
    return t.join(a, F.col("t.id") == F.col("a.id")).select(
        F.col("a.id").alias("account_id"),
        F.col("a.first_name"),
        F.col("a.last_name"),
        F.col("a.age"),
        F.col("a.country"),
        F.col("t.id").alias("id"),
        F.col("t.amount").cast("double").alias("amount"),
        F.col("t.account_type"),
        F.col("t.transaction_date"),
    )


def account_overview(tx: DataFrame, accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """Balance per (account, type) with holder details and country name (4.3)."""
    totals = tx.groupBy("id", "account_type").agg(money_total("amount").alias("total_amount"))
    holders = accounts.select("id", "first_name", "last_name", "age", "country").join(
        countries, F.col("country") == F.col("abbreviation")
    )
    return totals.join(holders, "id").select(
        "id", "first_name", "last_name", "age", "country_full_name", "account_type", "total_amount"
    )


def transaction_type_counts(tx: DataFrame) -> DataFrame:
    """Transactions (rows with a non-NULL id, not distinct) per account type (5.1)."""
    return tx.groupBy("account_type").agg(F.count("id").alias("cnt"))
