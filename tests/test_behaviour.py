"""Unusual amounts, cohort retention and lapse risk, against plain versions and their laws."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from ledgerspark.operators.hot_keys import join_hot
from ledgerspark.plans import behaviour, lapse_risk
from ledgerspark.sources.tables import load_ledger, typed_transactions
from tests.compare import same_rows

TX = "id long, account_type string, amount double, country string, transaction_date string"


def _rows(account, amounts):
    return [(account, None, a, None, "n/a") for a in amounts]


def test_unusual_amounts(spark):
    amounts = {
        1: [1.0] * 9 + [100.0],  # the furthest that one of ten can lie: three deviations
        2: [1.0] * 10 + [100.0, None],
        3: [123456789012.37] * 50,
        4: [0.1] * 16 + [-7.7, 7.9],  # two of eighteen, exactly on the limit
        5: [0.0] * 30 + [-50.0, -50.0],
        None: [1.0] * 20 + [900.0],
        6: [1.0] * 30 + [math.inf],
    }
    rows = [row for account, values in amounts.items() for row in _rows(account, values)]
    expected = []
    for account in (2, 5):
        values = [a for a in amounts[account] if a is not None]
        mean, spread = statistics.fmean(values), statistics.pstdev(values)
        expected += [(account, a, round((a - mean) / spread, 9)) for a in values if abs(a - mean) > 3 * spread]
    assert len(expected) == 3
    feed = spark.createDataFrame(rows, TX).repartition(7)
    found = behaviour.unusual_transactions(feed)
    same_rows(found.select("id", "amount", F.round("deviation", 9)), expected)
    swapped = behaviour.unusual_transactions(feed.withColumn("amount", -F.col("amount")))
    same_rows(swapped.select("id", "amount", F.round("deviation", 9)), [(i, -a, -d) for i, a, d in expected])


def test_hot_keys_join_as_others_do(spark):
    rows = spark.createDataFrame([(k, n) for k in (1, 2, 3, None) for n in range(3)], "key long, n int")
    names = spark.createDataFrame([(1, "a"), (3, "c"), (4, "d")], "key long, name string")
    for how in ("inner", "left"):
        plain = rows.join(names, "key", how).collect()
        for hot in ([], [1, 2], [1, 2, 3]):
            same_rows(join_hot(rows, names, "key", hot, how), plain)


def test_retention_keeps_silent_years(spark):
    days = {1: ["2018-01-01", " 2018-05-01 ", "2021-01-01"], 2: ["2018-02-01"], 3: ["2020-02-29", "2021-02-30"], None: ["2015-01-01"]}
    rows = [(account, None, None, None, day) for account, of in days.items() for day in of]
    tx = typed_transactions(spark.createDataFrame(rows * 2, TX))
    same_rows(
        behaviour.account_cohort_retention(tx),
        [(2018, 2018, 2, 2, 1.0), (2018, 2019, 2, 0, 0.0), (2018, 2020, 2, 0, 0.0), (2018, 2021, 2, 1, 0.5), (2020, 2020, 1, 1, 1.0), (2020, 2021, 1, 0, 0.0)],
    )
    same_rows(behaviour.account_cohort_retention(tx.where("id IS NULL")), [])


def test_lapse_risk_ranks_and_is_calibrated(spark, data_folder):
    ledger = load_ledger(spark, f"{data_folder}/sf0.1", register_views=False)
    before = ledger.transactions.where("transaction_date < '2021-01-01'").groupBy("id").agg(F.count("*").alias("n"))
    found = lapse_risk.account_lapse_risk(ledger.transactions, ledger.accounts).join(before, "id").toPandas()
    assert len(found) == before.join(ledger.accounts, "id").count() and found["risk"].between(0, 1).all()
    lapsed = found["lapsed"]

    def pairs_in_order(score):
        ranks = score.rank()
        return (ranks[lapsed].sum() - lapsed.sum() * (lapsed.sum() + 1) / 2) / (lapsed.sum() * (~lapsed).sum())

    assert pairs_in_order(found["risk"]) >= pairs_in_order(-found["n"]) - 0.03
    assert abs(found["risk"].mean() - lapsed.mean()) <= 0.1


def test_lapse_risk_ignores_the_year_itself(spark, sf0001):
    ledger = load_ledger(spark, sf0001, register_views=False)
    tx = ledger.transactions
    risks = lapse_risk.account_lapse_risk(tx, ledger.accounts, 2020).select("id", "risk").collect()
    # Made-up change: nobody has a transaction from 2020 on.
    silent = lapse_risk.account_lapse_risk(tx.where("transaction_date < '2020-01-01'").repartition(5), ledger.accounts, 2020)
    same_rows(silent.select("id", "risk"), risks)
    assert silent.where("NOT lapsed").isEmpty()


def test_lapse_risk_without_examples(spark, sf0001):
    ledger = load_ledger(spark, sf0001, register_views=False)
    first_year = ledger.transactions.where("transaction_date < '2012-01-01'")
    risks = {r["risk"] for r in lapse_risk.account_lapse_risk(first_year, ledger.accounts, 2012).collect()}
    assert risks == {0.5}
    assert lapse_risk.account_lapse_risk(ledger.transactions.limit(0), ledger.accounts).isEmpty()
