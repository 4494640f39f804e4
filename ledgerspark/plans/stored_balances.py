"""Account balances kept in a store and brought up to date when a year is delivered again.

Next to its balance, each account's row keeps what every year adds to it (the
year's total and latest booking date). A redelivered year then replaces that
year's part only: the ledger itself is not read again, and the latest date can
move back. Replacing a part twice gives the same row, so a run may be repeated
at any time. Rows belong to years as in ``plans.restatement``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import booking_date
from ledgerspark.functions.money import money
from ledgerspark.plans.restatement import DEFAULT_YEAR, stored_year
from ledgerspark.sources.published import new_folder, publish, published

_TOTAL = "decimal(28,2)"
_YEARS = f"map<string,struct<total:{_TOTAL},latest_date:date>>"


def _year_parts(raw_tx: DataFrame) -> DataFrame:
    """One row per id and year: ``year`` and ``part``, what the year's rows add up to."""
    totals = raw_tx.groupBy("id", stored_year().alias("year")).agg(
        F.sum(money("amount")).cast(_TOTAL).alias("total"), F.max(booking_date("transaction_date")).alias("latest_date")
    )
    return totals.select("id", "year", F.struct("total", "latest_date").alias("part"))


def _balance(years: Column) -> Column:
    """Sum of the years' totals; NULL if all are."""
    totals = F.transform(F.map_values(years), lambda part: part["total"])
    return F.aggregate(totals, F.lit(None).cast(_TOTAL), lambda sum_, total: F.coalesce(sum_ + total, sum_, total).cast(_TOTAL))


def _latest(years: Column) -> Column:
    return F.array_max(F.transform(F.map_values(years), lambda part: part["latest_date"]))


def _write(balances: DataFrame, store: str) -> None:
    folder = new_folder()
    balances.write.parquet(f"{store.rstrip('/')}/{folder}")
    publish(balances.sparkSession, store, folder)


def store_balances(raw_tx: DataFrame, store: str) -> None:
    """Sum up the whole ledger and publish the balances in ``store``."""
    years = F.map_from_entries(F.collect_list(F.struct("year", "part"))).cast(_YEARS).alias("years")
    per_id = _year_parts(raw_tx).groupBy("id").agg(years)
    _write(per_id.select("id", _latest(F.col("years")).alias("latest_date"), _balance(F.col("years")).alias("balance"), "years", F.lit(True).alias("changed")), store)


def read_balances(spark: SparkSession, store: str) -> DataFrame:
    """The balances as last published: ``id, latest_date, balance, changed``.

    ``changed`` tells whether the last refresh gave the id another balance or
    latest date, or found it for the first time.
    """
    return _stored(spark, store).select("id", "latest_date", F.col("balance").cast("double").alias("balance"), "changed")


def _stored(spark: SparkSession, store: str) -> DataFrame:
    folder = published(spark, store)
    if folder is None:
        raise ValueError(f"no balances are stored in {store!r}")
    return spark.read.parquet(folder)


def refresh_balances(redelivered: DataFrame, store: str, year: int = DEFAULT_YEAR) -> None:
    """Replace one year's part of the stored balances by what the extract's rows of that year add up to.

    Ids left without any row go, new ones come. Extract rows outside the year
    don't count.
    """
    name = f"{year:04d}"
    before = _stored(redelivered.sparkSession, store).select("id", "latest_date", "balance", "years")
    parts = _year_parts(redelivered.where(stored_year() == name)).select(F.col("id").alias("_id"), "part", F.lit(True).alias("_delivered"))
    both = before.withColumn("_known", F.lit(True)).join(parts, F.col("id").eqNullSafe(F.col("_id")), "full")
    none = F.create_map().cast(_YEARS)
    others = F.coalesce(F.map_filter("years", lambda stored, _: stored != name), none)
    replaced = F.map_concat(others, F.when(F.col("_delivered"), F.create_map(F.lit(name), F.col("part")).cast(_YEARS)).otherwise(none))
    after = both.select(
        F.when(F.col("_known"), F.col("id")).otherwise(F.col("_id")).alias("id"),
        F.struct("_known", "latest_date", "balance").alias("old"),
        replaced.alias("years"),
    ).where(F.size("years") > 0)
    after = after.select("id", _latest(F.col("years")).alias("latest_date"), _balance(F.col("years")).alias("balance"), "years", "old")
    same = F.col("old._known").isNotNull() & F.col("latest_date").eqNullSafe(F.col("old.latest_date")) & F.col("balance").eqNullSafe(F.col("old.balance"))
    _write(after.withColumn("changed", ~same).drop("old"), store)


def refreshed_balances(raw_tx: DataFrame, redelivered: DataFrame, store: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Store the balances of a ledger, refresh them from a redelivered year and return them as stored."""
    store_balances(raw_tx, store)
    refresh_balances(redelivered, store, year)
    return read_balances(raw_tx.sparkSession, store)
