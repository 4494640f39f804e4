"""Data-quality checks on the ledger tables.

They count or list what the reports silently leave out or merge: NULL and
orphan ids, unknown account types and countries, unreadable dates, rows
delivered twice and broken primary keys. Run them before the reports to
decide whether a load is fit to use.

All checks are single-pass aggregations or anti-joins against
pre-aggregated keys, so a hot key is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import booking_date
from ledgerspark.functions.money import money_total
from ledgerspark.functions.text import name_key
from ledgerspark.operators.keys import without_key
from ledgerspark.sources.schemas import TRANSACTION_COLUMNS

# The account types the feed is documented to hold, exactly as written.
KNOWN_ACCOUNT_TYPES = ("Personal", "Professional", "Business")

QUALITY_ISSUES = (
    "null_id",
    "orphan_id",
    "null_account_type",
    "unknown_account_type",
    "null_amount",
    "null_date",
    "bad_date",
    "repeated_row",
)


class KeyViolationError(ValueError):
    """Raised when a table's primary key does not hold."""


def _distinct_ids(tx: DataFrame) -> DataFrame:
    return tx.select("id").where(F.col("id").isNotNull()).distinct()


def transaction_quality_report(raw_tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of the feed breaking each expectation: one row per issue, all eight.

    ``raw_tx`` is the feed as delivered (dates as text). A row can count
    under several issues; an issue no row has counts 0.

    The feed is read once and grouped by all five columns (the grouping that
    finds repeated rows); every other count is a weighted sum over those
    distinct rows, and the orphan check anti-joins their distinct ids. The
    grouped result feeds both branches through one shared exchange.
    """
    grouped = raw_tx.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    t = F.col("account_type")
    d = F.col("transaction_date")

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    per_row = grouped.agg(
        rows_where(F.col("id").isNull()).alias("null_id"),
        rows_where(t.isNull()).alias("null_account_type"),
        rows_where(t.isNotNull() & ~t.isin(*KNOWN_ACCOUNT_TYPES)).alias("unknown_account_type"),
        rows_where(F.col("amount").isNull()).alias("null_amount"),
        rows_where(d.isNull()).alias("null_date"),
        rows_where(d.isNotNull() & booking_date(d).isNull()).alias("bad_date"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_row"),
    )
    issues = [i for i in QUALITY_ISSUES if i != "orphan_id"]
    counted = per_row.unpivot([], issues, "issue", "rows")
    # NULL ids are excluded by the sum, not by a filter: a filter would be
    # pushed into this branch's scan and stop it sharing the grouped exchange.
    per_id = grouped.groupBy("id").agg(F.sum("n").alias("n"))
    orphans = (
        without_key(per_id, accounts, "id")
        .agg(rows_where(F.col("id").isNotNull()).alias("rows"))
        .select(F.lit("orphan_id").alias("issue"), "rows")
    )
    return counted.unionByName(orphans).select("issue", F.col("rows").cast("bigint"))


def orphan_transactions(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Non-NULL ids of the feed with no account: their row count and money."""
    per_id = (
        tx.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), money_total("amount").alias("total_amount"))
    )
    return without_key(per_id, accounts, "id").select("id", "rows", "total_amount")


def unknown_country_accounts(accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """Accounts whose country is NULL or matches no abbreviation exactly."""
    return accounts.join(countries, F.col("country") == F.col("abbreviation"), "left_anti").select("id", "country")


def duplicate_transaction_rows(raw_tx: DataFrame) -> DataFrame:
    """Distinct feed rows delivered two or more times, with their number of copies."""
    return (
        raw_tx.groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def account_key_check(accounts: DataFrame, fail: bool = False) -> DataFrame:
    """Account ids held by two or more rows; empty when the key holds.

    With ``fail=True`` the check runs at once and raises
    ``KeyViolationError`` when any id repeats.
    """
    repeated = accounts.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    if fail and not repeated.isEmpty():
        sample = [tuple(r) for r in repeated.orderBy("id").limit(20).collect()]
        raise KeyViolationError(f"accounts.id is not unique; repeated ids (first 20): {sample}")
    return repeated


def dormant_accounts(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Accounts with no transaction at all in the feed.

    The feed's ids are made distinct first (partial aggregation collapses a
    hot id in every map task), then anti-joined.
    """
    return accounts.join(_distinct_ids(tx), "id", "left_anti").select("id", "age", "country", "first_name", "last_name")


def name_variants(accounts: DataFrame, column: str = "first_name") -> DataFrame:
    """Holder names written in more than one way: case, surrounding spaces or Unicode form.

    One row per spelling of a name that has at least two spellings:
    ``name_key`` (the name in NFC form, trimmed, lower-cased), the spelling
    exactly as stored (in a column named like ``column``), ``accounts``
    (holders with that spelling) and ``spellings`` (how many spellings the
    name has). Reports that compare names exactly count each spelling
    separately.

    Holders are counted per exact spelling first (partial aggregation), so
    the key is computed once per distinct name, not once per account.
    """
    per_spelling = (
        accounts.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("accounts"))
        .withColumn("name_key", name_key(column))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("name_key"))
    return (
        per_spelling.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("name_key", column, "accounts", "spellings")
    )


def first_name_variants(accounts: DataFrame) -> DataFrame:
    """First names written in more than one way (see ``name_variants``)."""
    return name_variants(accounts, "first_name")


def last_name_variants(accounts: DataFrame) -> DataFrame:
    """Last names written in more than one way (see ``name_variants``)."""
    return name_variants(accounts, "last_name")


def country_code_repairs(accounts: DataFrame, countries: DataFrame) -> DataFrame:
    """For every account whose country matches no abbreviation exactly, the code it most likely means.

    One row per such account (the rows of ``unknown_country_accounts``):
    ``id``, ``country`` as stored, ``repaired_country`` (the abbreviation
    equal to the stored value once surrounding spaces are removed and letters
    upper-cased; NULL when none is) and that code's ``country_full_name``.
    A repairable account is one that reports joining the lookup leave out
    only because of how its code is written.

    ``countries`` is the (small, broadcast) lookup; both joins are against it.
    """
    unknown = unknown_country_accounts(accounts, countries)
    lookup = countries.select(F.col("abbreviation").alias("repaired_country"), "country_full_name")
    return unknown.join(lookup, F.upper(F.trim(F.col("country"))) == F.col("repaired_country"), "left").select(
        "id", "country", "repaired_country", "country_full_name"
    )
