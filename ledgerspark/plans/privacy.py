"""Keeping personal data no longer and no wider than needed: expired transactions and tables for outsiders."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import booking_date
from ledgerspark.operators.hot_keys import join_hot, largest_keys
from ledgerspark.sources.landed import parse_landed_lines
from ledgerspark.sources.published import new_folder, publish
from ledgerspark.sources.schemas import LANDED_LINES, TRANSACTION_COLUMNS
from ledgerspark.sources.tables import table_path
from ledgerspark.sources.workdir import shared_dir

DEFAULT_CUTOFF = dt.date(2017, 1, 1)
DEFAULT_GROUP = 5


def retention_purge(tables: dict[str, DataFrame], store: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Write all tables anew without transactions dated before ``cutoff`` and without holders of whom nothing newer is left.

    ``tables`` holds account_txns, txn_redelivery, txn_csv_lines and accounts. Transactions without a valid
    date, lines that the import doesn't accept and accounts without any
    transaction stay. The new tables appear together in ``store`` (see
    ``sources.published``), so a stopped run is completed by running again; ``removed_accounts``
    beside them lists the removed ids. The given tables are not touched: delete them once the new ones are in use.

    Returns ``table, rows_before, removed``, one row per table.
    """
    spark, name = tables["accounts"].sparkSession, new_folder()
    folder = f"{store.rstrip('/')}/{name}"
    before = F.lit(cutoff)
    marked = {t: tables[t].withColumn("_expired", F.coalesce(booking_date("transaction_date") < before, F.lit(False))) for t in ("account_txns", "txn_redelivery")}
    parsed = parse_landed_lines(tables["txn_csv_lines"], keep_ignored=True)
    marked["txn_csv_lines"] = parsed.withColumn("_expired", F.coalesce(F.col("transaction_date") < before, F.lit(False)))

    transactions = [marked["account_txns"], marked["txn_redelivery"], marked["txn_csv_lines"].where("reason IS NULL")]
    per_table = [df.where("id IS NOT NULL").groupBy("id").agg(F.bool_and("_expired").alias("_expired")) for df in transactions]
    per_id = per_table[0].union(per_table[1]).union(per_table[2]).groupBy("id").agg(F.bool_and("_expired").alias("_expired"))
    accounts = tables["accounts"]
    gone = accounts.select("id").distinct().join(per_id.where("_expired"), "id", "left_semi")
    gone.write.parquet(f"{folder}/removed_accounts")

    kept = {t: df.where(~F.col("_expired")).select(*(LANDED_LINES.names if t == "txn_csv_lines" else TRANSACTION_COLUMNS)) for t, df in marked.items()}
    kept["accounts"] = accounts.join(spark.read.schema("id long").parquet(f"{folder}/removed_accounts"), "id", "left_anti").select(*accounts.columns)
    counts = []
    for table, rows in kept.items():
        rows.write.parquet(table_path(folder, table))
        total = tables[table].count()
        counts.append((table, total, total - spark.read.schema(rows.schema).parquet(table_path(folder, table)).count()))
    publish(spark, store, name)
    return spark.createDataFrame(counts, "table string, rows_before long, removed long")


def account_token(secret: bytes) -> Column:
    """A column of tokens for ``id`` that only holders of ``secret`` can work out (HMAC with SHA-256).

    The secret travels inside the function's code, not as a value of the query,
    so that neither plans nor event logs show it.
    """

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest())

    return token(F.col("id"))


def shareable_ledger(raw_tx: DataFrame, accounts: DataFrame, secret: bytes, k: int = DEFAULT_GROUP) -> DataFrame:
    """The feed for outside analysts: tokens for accounts, ten-year age bands, and no holder who stands out.

    Transactions are withheld if fewer than ``k`` accounts with transactions
    share their holder's age band and country; NULL is a value of its own in
    both. The same secret gives the same tokens in every export. Of an id given
    twice in ``accounts``, the holder of the lowest age and country counts.
    """
    if not secret:
        raise ValueError("account tokens need a secret")
    shared_dir(raw_tx.sparkSession)
    age_from = (F.floor(F.col("age") / 10) * 10).cast("int")
    holder = F.min(F.struct(age_from.alias("age_from"), F.col("country").alias("holder_country"))).alias("holder")
    active = raw_tx.where("id IS NOT NULL").groupBy("id").agg(F.count("*").alias("rows"))
    holders = accounts.groupBy("id").agg(holder).join(active, "id").withColumn("alike", F.to_json("holder")).checkpoint()
    groups = holders.groupBy("alike").agg(F.count("*").alias("accounts")).where(F.col("accounts") >= k)
    common = join_hot(holders, groups, "alike", largest_keys(groups, "alike", "accounts"))
    # Tokens are made per account, and never saved beside the ids.
    shown = common.select("id", account_token(secret).alias("account_token"), "holder.age_from", "holder.holder_country")
    rows = join_hot(raw_tx.select(*TRANSACTION_COLUMNS), shown, "id", largest_keys(holders, "id", "rows"))
    return rows.select("account_token", "age_from", "holder_country", "account_type", "amount", "country", "transaction_date")
