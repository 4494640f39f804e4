"""Account holders seen as clients: who holds several accounts, and how much business each brings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import caseless
from ledgerspark.operators.hot_keys import join_hot, largest_keys
from ledgerspark.operators.keys import with_key
from ledgerspark.operators.ranks import values_at_shares
from ledgerspark.sources.workdir import shared_dir

SCORES = 5


def client_view(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account with its client: the lowest account id, number of accounts and total balance.

    Accounts belong to one client if first name, last name and country agree
    but for surrounding spaces, case and Unicode form, and ages are equal. An
    account that lacks one of the four is a client of its own. Every row of
    ``accounts`` gives one row; a repeated id counts as often as it is given.
    """
    shared_dir(accounts.sparkSession)
    totals = tx.groupBy("id").agg(F.sum("amount").alias("balance"))
    texts = ["first_name", "last_name", "country"]
    held = accounts.select("id", "age", *[caseless(c).alias(c) for c in texts]).join(totals, "id", "left")
    known = F.col("age").isNotNull()
    for text in texts:
        known = known & (F.col(text) != "")
    # Saved, as names are compared by Python code: once for the groups and their rows.
    held = held.select("id", F.coalesce("balance", F.lit(0)).alias("balance"), F.when(known, F.to_json(F.struct("age", *texts))).alias("person")).checkpoint()
    clients = held.where("person IS NOT NULL").groupBy("person")
    clients = clients.agg(F.min("id").alias("client_id"), F.count("*").alias("client_accounts"), F.sum("balance").alias("client_balance"))
    clients = clients.where("client_accounts > 1")
    rows = join_hot(held, clients, "person", largest_keys(clients, "person", "client_accounts"), "left")
    return rows.select(
        "id",
        F.coalesce("client_id", "id").alias("client_id"),
        F.coalesce("client_accounts", F.lit(1)).cast("bigint").alias("client_accounts"),
        F.coalesce("client_balance", "balance").cast("double").alias("client_balance"),
    )


def _score(column: str, cuts: list) -> Column:
    """1 plus the number of cuts that the value lies above."""
    score = F.lit(1)
    for cut in cuts:
        score = score + (F.col(column) > F.lit(cut)).cast("int")
    return score.cast("int")


def account_value_scores(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """How recently, how often and with how much money each active holder transacts, scored 1 to 5.

    Only dated transactions of ids with an account count. Of ``n`` holders, one
    with ``L`` holders strictly below scores 1 plus the whole part of
    ``5 * L / n``, so equal values score equally and 5 is best. ``turnover`` is the sum
    of absolute amounts.
    """
    shared_dir(tx.sparkSession)
    active = tx.where("id IS NOT NULL AND transaction_date IS NOT NULL").groupBy("id")
    active = active.agg(
        F.max("transaction_date").alias("last_date"), F.count("*").alias("transactions"), F.coalesce(F.sum(F.abs("amount")), F.lit(0)).alias("turnover")
    )
    active = with_key(active, accounts.select("id").distinct(), "id").checkpoint()
    scored = {"recency": "last_date", "frequency": "transactions", "money": "turnover"}
    scores = [_score(column, values_at_shares(active, column, SCORES)).alias(name) for name, column in scored.items()]
    return active.select("id", "last_date", "transactions", F.col("turnover").cast("double").alias("turnover"), *scores)
