"""Further ledger reports: per year, per country, per type, rankings and cut-offs.

They follow the same rules as ``plans.reports``: exact comparison of text,
exact decimal money returned as DOUBLE, aggregation before joins, and the
country lookup as the only broadcast side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import booking_year
from ledgerspark.functions.money import money_total, rounded_mean, sum_cents_where
from ledgerspark.operators.keys import with_key
from ledgerspark.operators.topk import top_k, top_k_per_group
from ledgerspark.plans.quality import KNOWN_ACCOUNT_TYPES
from ledgerspark.plans.reports import DEFAULT_YEARS, account_balances, expenses_earnings_aggs, holder_balances


def _names(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", "first_name", "last_name")


def _dated(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("transaction_date").isNotNull()).withColumn("year", booking_year("transaction_date"))


def yearly_expenses_and_earnings(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expenses (positive) and earnings per holder and booking year."""
    totals = _dated(tx).groupBy("id", "year").agg(*expenses_earnings_aggs())
    return totals.join(_names(accounts), "id").select("id", "year", "first_name", "last_name", "expenses", "earnings")


def expenses_pivot_fixed(tx: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Expenses (positive) per account for a fixed list of years, zeros filling gaps.

    Only accounts with some negative amount appear.
    """
    year = booking_year("transaction_date")
    aggs = [F.abs(sum_cents_where(year == y)).alias(str(y)) for y in years]
    spent = tx.where(F.col("amount") < 0)
    if not aggs:
        return spent.select("id").distinct()
    return spent.groupBy("id").agg(*aggs)


def balance_per_country(tx: DataFrame, accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """Total balance and number of holders per holder country (exact lookup match)."""
    per_account = tx.groupBy("id").agg(F.sum("amount").alias("total"))
    holders = accounts.select("id", "country").join(countries, F.col("country") == F.col("abbreviation"))
    return (
        per_account.join(holders, "id")
        .groupBy("abbreviation", "country_full_name")
        .agg(F.count("id").alias("accounts"), money_total("total").alias("total_amount"))
    )


def account_type_mix_per_country(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct accounts holding each documented account type, per holder country.

    Every holder country with a joined transaction gets a row (NULL country
    too); type values other than the three documented ones count nowhere.
    """
    t = F.col("account_type")
    pairs = (
        tx.where(F.col("id").isNotNull())
        .select("id", F.when(t.isin(*KNOWN_ACCOUNT_TYPES), t).alias("account_type"))
        .distinct()
    )
    joined = pairs.join(accounts.select("id", "country"), "id")
    return joined.groupBy("country").agg(
        *[F.count(F.when(F.col("account_type") == name, F.lit(1))).alias(name) for name in KNOWN_ACCOUNT_TYPES]
    )


def top_balances_per_country(tx: DataFrame, accounts: DataFrame, countries: DataFrame, k: int = 3) -> DataFrame:
    """The k holders with the largest balances in each holder country, ranked 1..k.

    NULL balances rank last, ties go to the lower id. For k = 1 the rows are
    those of ``richest_per_country``.
    """
    ranked = top_k_per_group(
        holder_balances(tx, accounts, countries),
        ["country"],
        [F.col("total_amount").desc_nulls_last(), F.col("id").asc()],
        k,
    )
    return ranked.select("country_full_name", "rank_no", "id", "first_name", "last_name", "total_amount")


def top_first_names_per_country(accounts: DataFrame, countries: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent first names in each holder country, ties by name."""
    counts = (
        accounts.where(F.col("first_name").isNotNull())
        .join(countries, F.col("country") == F.col("abbreviation"))
        .groupBy("country", "country_full_name", "first_name")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = top_k_per_group(counts, ["country"], [F.col("cnt").desc(), F.col("first_name").asc()], k)
    return ranked.select("country_full_name", "rank_no", "first_name", "cnt")


def avg_amount_per_year(tx: DataFrame) -> DataFrame:
    """Exact mean signed amount per id and booking year, rounded to cents."""
    return _dated(tx).groupBy("id", "year").agg(rounded_mean("amount").alias("avg_amount"))


def latest_transaction_per_account(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each holder's most recent dated transaction, in full, with the holder's name.

    Ties go to the larger amount (NULL last), then account type and country
    ascending (NULL first). One row per id is kept before joining names;
    the rank filter becomes a group limit applied before the shuffle.
    """
    latest = top_k_per_group(
        tx.where(F.col("transaction_date").isNotNull()),
        ["id"],
        [
            F.col("transaction_date").desc(),
            F.col("amount").desc_nulls_last(),
            F.col("account_type").asc_nulls_first(),
            F.col("country").asc_nulls_first(),
        ],
        1,
    )
    return latest.join(_names(accounts), "id").select(
        "id",
        "first_name",
        "last_name",
        "transaction_date",
        F.col("amount").cast("double").alias("amount"),
        "account_type",
        "country",
    )


def transactions_by_year_and_type(tx: DataFrame) -> DataFrame:
    """Transactions, money and distinct accounts per booking year and account type."""
    return (
        tx.withColumn("year", booking_year("transaction_date"))
        .groupBy("year", "account_type")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_total("amount").alias("total_amount"),
            F.count_distinct("id").alias("accounts"),
        )
    )


def top_spenders(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the largest total expenses (positive); ties by id, NULL first."""
    totals = (
        tx.where(F.col("amount") < 0)
        .groupBy("id")
        .agg(F.abs(F.sum("amount")).cast("double").alias("total_expenses"))
    )
    return top_k(totals, [F.col("total_expenses").desc(), F.col("id").asc_nulls_first()], k)


def cross_border_transactions(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per holder, transactions booked in a country other than the holder's own.

    The feed is first reduced to one row per (id, transaction country), so
    the join sees a bounded number of rows per account.
    """
    per_country = (
        tx.where(F.col("id").isNotNull() & F.col("country").isNotNull())
        .groupBy("id", "country")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    )
    holders = accounts.where(F.col("country").isNotNull()).select("id", F.col("country").alias("holder_country"))
    return (
        per_country.join(holders, "id")
        .where(F.col("country") != F.col("holder_country"))
        .groupBy("id")
        .agg(
            F.sum("n").alias("transactions"),
            money_total("total").alias("total_amount"),
            F.count("country").alias("countries"),
        )
    )


def account_balances_as_of(tx: DataFrame, as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Balance and latest date per id counting only rows booked on or before ``as_of``."""
    return account_balances(tx.where(F.col("transaction_date") <= F.lit(as_of)))


def balance_by_type_pivot(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each holder's balance per documented account type, side by side (0 when none)."""
    t = F.col("account_type")
    per_id = tx.groupBy("id").agg(*[sum_cents_where(t == name).alias(name) for name in KNOWN_ACCOUNT_TYPES])
    return with_key(per_id, accounts, "id")


def most_active_accounts(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the most transactions, ties by id, with their share of all rows.

    The share's denominator counts every row (NULL ids too) and is a scalar
    subquery, planned and run by Spark alongside the ranking.
    """
    counts = tx.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("transactions"))
    total = tx.select(F.count(F.lit(1))).scalar()
    ranked = top_k(counts, [F.col("transactions").desc(), F.col("id").asc()], k)
    return ranked.select("id", "transactions", (F.col("transactions") / total).cast("double").alias("share"))


def invalid_accounts_summary(
    tx: DataFrame, accounts: DataFrame, account_type: str = "Professional", min_age: int = 26
) -> DataFrame:
    """Per holder under ``min_age``: number and total of their ``account_type`` transactions."""
    per_id = (
        tx.where(F.col("account_type") == F.lit(account_type))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("violations"), money_total("amount").alias("total_amount"))
    )
    young = accounts.where(F.col("age") < min_age)
    return per_id.join(young, "id").select(
        F.col("id").alias("account_id"), "first_name", "last_name", "age", "country", "violations", "total_amount"
    )


def monthly_balance_snapshots(tx: DataFrame) -> DataFrame:
    """Each account's running balance at the end of every month of its active span.

    Per id (NULL id included), from the month of its first dated transaction
    to the month of its last, one row per calendar month: ``month`` (first
    day), ``month_total`` (that month's amounts, 0 when none) and
    ``balance`` (all amounts booked up to the month's end). Undated rows are
    left out; NULL amounts add nothing.

    The feed is reduced to one row per (id, month) first, so the running sum
    works on at most one row per month per account.
    """
    monthly = (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy("id", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("amount").alias("total"))
    )
    by_month = Window.partitionBy("id").orderBy("month")
    running = monthly.select(
        "id",
        F.col("month").alias("booked"),
        "total",
        F.sum("total").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month")).alias("until"),
    )
    # A balance holds for every month up to the next one with transactions.
    months = running.select("*", F.explode(F.sequence("booked", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    zero = F.lit(0).cast("double")
    return months.select(
        "id",
        "month",
        F.when(F.col("month") == F.col("booked"), F.coalesce(F.col("total").cast("double"), zero)).otherwise(zero).alias("month_total"),
        F.coalesce(F.col("balance").cast("double"), zero).alias("balance"),
    )


def account_activity_gaps(tx: DataFrame) -> DataFrame:
    """Per account, its active days and the longest stretch between two active days.

    An active day is a booking date with at least one transaction. For every
    non-NULL id: ``active_days``, ``longest_gap_days`` (days between two
    consecutive active days, 0 with a single active day) and the two active
    days bounding the longest gap (the earliest such gap on ties; NULL with a
    single active day).

    Transactions are reduced to distinct (id, day) first; the gaps come from
    ``lag`` over each account's days, at most one row per calendar day.
    """
    days = tx.where(F.col("id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "id", F.col("transaction_date").alias("day")
    ).distinct()
    by_day = Window.partitionBy("id").orderBy("day")
    gaps = days.withColumn("previous", F.lag("day").over(by_day)).withColumn(
        "gap", F.datediff(F.col("day"), F.col("previous"))
    )
    widest = F.max_by(F.struct("previous", "day"), F.struct(F.col("gap"), F.unix_date(F.col("day")) * -1))
    per_id = gaps.groupBy("id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days"),
        widest.alias("w"),
    )
    return per_id.select(
        "id",
        "active_days",
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
        F.col("w.previous").alias("gap_start"),
        F.when(F.col("w.previous").isNotNull(), F.col("w.day")).alias("gap_end"),
    )


# Age bands of the holders' summary: label, lowest age, highest age (both included).
AGE_BANDS = [
    ("under 18", 0, 17),
    ("18-25", 18, 25),
    ("26-40", 26, 40),
    ("41-65", 41, 65),
    ("over 65", 66, None),
]
UNKNOWN_AGE_BAND = "unknown"


def age_band(age: Column | str) -> Column:
    """The band label of an age; ``unknown`` for a NULL or negative age."""
    a = F.col(age) if isinstance(age, str) else age
    label = F.lit(UNKNOWN_AGE_BAND)
    for name, low, high in reversed(AGE_BANDS):
        inside = a >= low if high is None else a.between(low, high)
        label = F.when(inside, F.lit(name)).otherwise(label)
    return label


def age_band_summary(tx: DataFrame, accounts: DataFrame, account_type: str = "Professional") -> DataFrame:
    """Holders, transactions and money per age band of the holder.

    Per band (``AGE_BANDS`` plus ``unknown``): ``holders`` (accounts in the
    band), ``active_holders`` (those with at least one transaction),
    ``transactions``, ``typed_transactions`` (those of ``account_type``, the
    type the under-26 rule is about) and ``total_amount``. Transactions whose
    id has no account are left out.

    The feed is reduced to one row per id before the join, so the join and
    the final grouping see one row per account.
    """
    per_id = tx.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("account_type") == F.lit(account_type)).alias("typed"),
        F.sum("amount").alias("total"),
    )
    holders = accounts.select("id", age_band("age").alias("age_band"))
    joined = holders.join(per_id, "id", "left")
    return joined.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("holders"),
        F.count("transactions").alias("active_holders"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("typed"), F.lit(0)).alias("typed_transactions"),
        F.coalesce(money_total("total"), F.lit(0.0)).alias("total_amount"),
    )
