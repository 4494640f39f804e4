"""How accounts behave: amounts unusual for them, and how long they stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import booking_year
from ledgerspark.operators.hot_keys import join_hot, largest_keys
from ledgerspark.sources.schemas import TRANSACTION_COLUMNS
from ledgerspark.sources.workdir import shared_dir

# Deviations this close to the limit, relative to it, count as on it: binary
# fractions of cents put some exact ties just above.
TIE = 1e-9


def unusual_transactions(raw_tx: DataFrame, k: float = 3) -> DataFrame:
    """Transactions whose amount is over ``k`` standard deviations from their account's mean.

    Columns: those of the feed, unchanged, and ``deviation``, the distance from
    the mean in standard deviations (population form). Repeated rows count and
    appear as often as delivered. Rows without an id or an amount don't count,
    and ids with amounts that are not finite numbers give no row.

    Each account's mean and deviation are saved first, one row per account;
    the feed's rows then meet them without gathering a busy account in one task.
    """
    spark = raw_tx.sparkSession
    shared_dir(spark)
    rows = raw_tx.select(*TRANSACTION_COLUMNS).where("id IS NOT NULL AND amount IS NOT NULL")
    usual = rows.groupBy("id").agg(
        F.count("*").alias("_rows"), F.avg("amount").alias("_mean"), F.stddev_pop("amount").alias("_spread"), (F.min("amount") < F.max("amount")).alias("_varies")
    )
    # Of n values, none is more than sqrt(n - 1) deviations from the mean.
    usual = usual.where(F.col("_varies") & (F.col("_rows") - 1 > k * k)).drop("_varies").checkpoint()
    compared = join_hot(rows, usual, "id", largest_keys(usual, "id", "_rows"))
    deviation = (F.col("amount") - F.col("_mean")) / F.col("_spread")
    found = compared.select(*TRANSACTION_COLUMNS, deviation.alias("deviation"))
    return found.where((F.abs("deviation") > k * (1 + TIE)) & ~F.isnan("deviation"))


def account_cohort_retention(tx: DataFrame) -> DataFrame:
    """Of the accounts first active in each year, how many are active in it and every later year.

    One row per cohort and year up to the latest year of the data, also for
    years in which none of the cohort was active. Ids without an account count.
    """
    years = tx.select("id", booking_year("transaction_date").alias("year")).where("id IS NOT NULL AND year IS NOT NULL")
    per_id = years.groupBy("id").agg(F.min("year").alias("cohort_year"), F.collect_set("year").alias("years"))
    active = per_id.select("cohort_year", F.explode("years").alias("year")).groupBy("cohort_year", "year").agg(F.count("*").alias("active"))
    cohorts = active.where("cohort_year = year").select("cohort_year", F.col("active").alias("accounts"))
    last = active.agg(F.max("year").alias("last"))
    grid = cohorts.join(F.broadcast(last), F.col("cohort_year") <= F.col("last")).select(
        "cohort_year", F.explode(F.sequence("cohort_year", "last")).alias("year"), "accounts"
    )
    counted = grid.join(active, ["cohort_year", "year"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return counted.select("cohort_year", "year", "accounts", "active", (F.col("active") / F.col("accounts")).alias("retention"))
