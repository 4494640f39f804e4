"""The clean transactions table that analysts query, and the rows set aside for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import booking_date
from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.operators.grouping import group_shuffled
from ledgerspark.operators.hot_keys import join_hot, largest_keys
from ledgerspark.plans.quality import KNOWN_ACCOUNT_TYPES
from ledgerspark.sources.schemas import TRANSACTION_COLUMNS


def repaired_transactions(raw_tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every feed row as delivered, its repaired type, amount and date, and why it can't be used.

    The feed's columns are kept; ``clean_type``, ``clean_amount`` and
    ``clean_date`` hold the repaired values and ``reason`` is NULL for usable
    rows. Amounts that no two-place decimal can hold count as missing.
    """
    known = accounts.select("id").where("id IS NOT NULL").distinct().withColumn("_known", F.lit(True))
    hot = largest_keys(raw_tx.groupBy("id").agg(F.count("*").alias("rows")), "id", "rows")
    rows = join_hot(raw_tx.select(*TRANSACTION_COLUMNS), known, "id", hot, "left")
    account_type = F.initcap(F.lower(F.trim("account_type")))
    repaired = rows.withColumns(
        {
            "clean_type": F.when(account_type.isin(*KNOWN_ACCOUNT_TYPES), account_type),
            "clean_amount": F.col("amount").try_cast(MONEY_TYPE),
            "clean_date": booking_date("transaction_date"),
        }
    )
    reason = (
        F.when(F.col("id").isNull(), "no account id")
        .when(F.col("_known").isNull(), "unknown account")
        .when(F.col("clean_type").isNull(), "unknown account type")
        .when(F.col("clean_amount").isNull(), "no amount")
        .when(F.col("clean_date").isNull(), "no valid date")
    )
    return repaired.withColumn("reason", reason).drop("_known")


def cleaned_ledger(raw_tx: DataFrame, accounts: DataFrame, folder: str) -> DataFrame:
    """Write the clean ledger and the quarantine, and return the clean ledger as written.

    ``<folder>/clean`` has one row per distinct repaired row with the number of
    feed rows it stands for (``copies``); ``<folder>/quarantine`` has the unusable
    rows as delivered with a ``reason``. Copies and quarantined rows add up to the feed.
    """
    rows = repaired_transactions(raw_tx, accounts)
    usable = F.col("reason").isNull()
    clean = rows.where(usable).select(
        "id", F.col("clean_type").alias("account_type"), F.col("clean_amount").alias("amount"), "country", F.col("clean_date").alias("transaction_date")
    )
    group_shuffled(clean, TRANSACTION_COLUMNS).agg(F.count("*").alias("copies")).write.mode("overwrite").parquet(f"{folder}/clean")
    rows.where(~usable).select(*TRANSACTION_COLUMNS, "reason").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return raw_tx.sparkSession.read.parquet(f"{folder}/clean")
