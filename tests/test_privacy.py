"""Expired transactions and holders go for good; shared tables name nobody. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import privacy
from ledgerspark.sources.published import published
from ledgerspark.sources.tables import load_ledger, table_path
from tests.compare import same_rows

TX = "id long, account_type string, amount double, country string, transaction_date string"
ACCOUNTS = "id long, age int, country string, first_name string, last_name string"
LINES = "file_name string, line_no int, line string, landed_at timestamp_ntz"


def _tx(spark, *rows):
    return spark.createDataFrame([(i, "Personal", 1.0, "VD", date) for i, date in rows], TX)


def test_purge_and_purge_again(spark, tmp_path):
    landed = dt.datetime(2021, 1, 1)
    lines = ["3;Personal;1;VD;2016-12-31", "4;Personal;1;VD;2017-01-01", "bad line of 2010-01-01", ""]
    tables = {
        "account_txns": _tx(spark, (1, "2016-12-31"), (1, " 2010-01-01 "), (2, "2016-01-01"), (4, "2016-01-01"), (5, "2016-01-01"), (5, None), (None, "2016-01-01")),
        "txn_redelivery": _tx(spark, (2, "2021-01-01"), (9, "2001-01-01")),
        "txn_csv_lines": spark.createDataFrame([("f", n, line, landed) for n, line in enumerate(lines)], LINES),
        "accounts": spark.createDataFrame([(i, 30, "VD", "A", "B") for i in (1, 2, 3, 4, 5, 6, None)], ACCOUNTS),
    }
    same_rows(privacy.retention_purge(tables, str(tmp_path)), [("account_txns", 7, 6), ("txn_redelivery", 2, 1), ("txn_csv_lines", 4, 1), ("accounts", 7, 2)])
    folder = published(spark, str(tmp_path))
    same_rows(spark.read.parquet(f"{folder}/removed_accounts"), [(1,), (3,)])
    purged = {name: spark.read.parquet(table_path(folder, name)) for name in tables}
    assert {name: df.columns for name, df in purged.items()} == {name: df.columns for name, df in tables.items()}
    same_rows(purged["accounts"].select("id"), [(2,), (4,), (5,), (6,), (None,)])
    assert {r["removed"] for r in privacy.retention_purge(purged, str(tmp_path)).collect()} == {0}
    assert {r["removed"] for r in privacy.retention_purge(tables, str(tmp_path), dt.date(1900, 1, 1)).collect()} == {0}


def test_holders_who_stand_out_are_withheld(spark):
    # Two holders in their thirties in VD, two of unknown age and country, and a single one.
    people = [(1, 30, "VD"), (2, 39, "VD"), (3, 40, "VD"), (4, None, None), (5, None, None), (6, 41, "VD")]
    accounts = spark.createDataFrame([(i, age, country, "A", "B") for i, age, country in people], ACCOUNTS)
    tx = _tx(spark, (1, "2021-01-01"), (1, "2021-01-01"), (2, None), (3, "x"), (4, "y"), (5, "z"), (99, "w"), (None, "v"))
    shared = privacy.shareable_ledger(tx, accounts, b"made-up secret", k=2)
    kept = [(30, "VD", "2021-01-01"), (30, "VD", "2021-01-01"), (30, "VD", None), (None, None, "y"), (None, None, "z")]
    same_rows(shared.select("age_from", "holder_country", "transaction_date"), kept)
    assert shared.select("account_token").distinct().count() == 4


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_tokens_depend_on_the_secret_alone(spark, tables, request):
    ledger = load_ledger(spark, request.getfixturevalue(tables), register_views=False)
    first, again, other = [privacy.shareable_ledger(ledger.raw_transactions, ledger.accounts, s) for s in (b"one", b"one", b"two")]
    same_rows(again, first.collect())
    same_rows(other.drop("account_token"), first.drop("account_token").collect())
    assert other.join(first, "account_token", "left_semi").isEmpty()
    groups = first.groupBy("age_from", "holder_country").agg(F.count_distinct("account_token").alias("tokens"))
    assert groups.where("tokens < 5").isEmpty()
    assert first.where("account_token IS NULL").isEmpty()


def test_the_secret_shows_in_no_plan(spark, capsys):
    accounts = spark.createDataFrame([(1, 30, "VD", "A", "B")], ACCOUNTS)
    privacy.shareable_ledger(_tx(spark, (1, "2021-01-01")), accounts, b"made-up-secret", k=1).explain(True)
    assert "made-up-secret" not in capsys.readouterr().out
    with pytest.raises(ValueError, match="need a secret"):
        privacy.shareable_ledger(_tx(spark, (1, "2021-01-01")), accounts, b"")
