"""Approximate counts and percentiles with bounded memory per group.

Exact distinct counts shuffle every distinct key; these estimates keep a
fixed-size sketch per group instead (HyperLogLog++ for distinct counts, a
Greenwald-Khanna quantile summary for percentiles). Sketches merge map-side,
so a group holding a third of all rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import booking_year
from ledgerspark.plans.reports import holder_balances

# Relative standard deviation of the distinct-count sketches. At 1% the
# stated 5% bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def account_type_counts_approx(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ids per exact account type (NULL type its own row)."""
    return tx.groupBy("account_type").agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_accounts"))


def distinct_accounts_per_year_approx(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ids per booking year (rows without a valid date left out)."""
    return (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy(booking_year("transaction_date").alias("year"))
        .agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_accounts"))
    )


def balance_percentiles_per_country(
    tx: DataFrame, accounts: DataFrame, countries: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Median and 90th percentile of holder balances per country, with the exact holder count.

    Eligible balances are those of ``richest_per_country``; NULL balances are
    left out.
    """
    balances = holder_balances(tx, accounts, countries).where(F.col("total_amount").isNotNull())
    return (
        balances.groupBy("country", "country_full_name")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("p"),
        )
        .select(
            "country_full_name",
            "accounts",
            F.col("p")[0].cast("double").alias("p50"),
            F.col("p")[1].cast("double").alias("p90"),
        )
    )
