"""Payments that an account's balance does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.hot_keys import join_hot, largest_keys
from ledgerspark.sources.workdir import shared_dir

# An account's days are broadcast only for so many accounts, the busiest ones.
MOST_BUSY_ACCOUNTS = 20
_DAY = ["id", "transaction_date"]


def balances_before(asked: DataFrame, books: DataFrame) -> DataFrame:
    """The balance on the books before each account and day that occurs in ``asked``.

    One row per distinct ``id`` and ``transaction_date`` of ``asked``, without
    NULLs, with ``balance``: the exact sum of the ``books`` amounts of that id with an
    earlier date, 0 if there are none. Both tables are reduced to one row per account and
    day before the running sum, which therefore never sees more rows of an
    account than there are days, however many transactions it has.
    """
    wanted = asked.select(*_DAY, F.lit(None).cast(books.schema["amount"].dataType).alias("amount"), F.lit(True).alias("_asked"))
    booked = books.select(*_DAY, "amount", F.lit(False).alias("_asked"))
    days = wanted.unionByName(booked).where("id IS NOT NULL AND transaction_date IS NOT NULL")
    days = days.groupBy(*_DAY).agg(F.sum("amount").alias("_day_total"), F.bool_or("_asked").alias("_asked"))
    earlier = Window.partitionBy("id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    balance = F.coalesce(F.sum("_day_total").over(earlier), F.lit(0))
    return days.withColumn("balance", balance).where("_asked").select(*_DAY, "balance")


def overdraft_check(landed: DataFrame, books: DataFrame) -> DataFrame:
    """Landed transactions with the balance their account had before that day, and whether it covers them.

    One row per row of ``landed``. ``balance_before`` is NULL where the id or
    the date is; ``overdrawn`` is NULL where the amount or that balance is, and
    true for a payment (negative amount) that takes the balance below 0. Other
    landed rows and bookings of the same day or later have no influence.
    """
    shared_dir(landed.sparkSession)
    # Saved, so that the books are read once for busy accounts and all others.
    balances = balances_before(landed, books).checkpoint()
    busiest = largest_keys(landed.groupBy("id").agg(F.count("*").alias("rows")), "id", "rows", MOST_BUSY_ACCOUNTS)
    rows = join_hot(landed, balances, "id", busiest, "left", also=["transaction_date"])
    overdrawn = (F.col("amount") < 0) & (F.col("amount") + F.col("balance") < 0)
    return rows.select(
        "file_name",
        "line_no",
        "id",
        "amount",
        "transaction_date",
        F.col("balance").cast("double").alias("balance_before"),
        F.when(F.col("amount").isNotNull() & F.col("balance").isNotNull(), overdrawn).alias("overdrawn"),
    )
