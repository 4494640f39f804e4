"""Stored balances stay equal to balances summed anew, whatever is delivered and however often."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import stored_balances
from ledgerspark.sources import published
from tests.compare import same_rows

TX = "id long, account_type string, amount double, country string, transaction_date string"


def _rows(*rows):
    """Made-up transactions from id, amount and date text."""
    return [(i, "Personal", amount, "VD", date) for i, amount, date in rows]


def test_refreshed_rows_worked_out_by_hand(spark, tmp_path):
    feed = _rows(
        (1, 10.0, "2020-05-01"), (1, 5.0, "2021-05-01"),  # loses its latest row
        (2, 3.0, "2021-01-01"),  # has rows in 2021 only and disappears
        (3, 1.0, "2021-01-01"), (3, None, "2019-01-01"),  # stays as it is
        (4, 1.0, "2021-07-01"),  # amount amended
        (None, 2.0, "2021-01-01"), (None, 2.0, None),
        (6, None, "2020-01-01"), (6, 4.0, " 2021-01-01"),  # a leading space keeps a row out of the year
    )
    extract = _rows((3, 1.0, "2021-01-01"), (4, 2.5, "2021-07-01"), (5, -1.0, "2021-02-30"), (None, 8.0, "2021-09-01"), (1, 100.0, "2022-01-01"))
    balances = stored_balances.refreshed_balances(spark.createDataFrame(feed, TX), spark.createDataFrame(extract, TX), str(tmp_path))
    same_rows(
        balances,
        [
            (1, dt.date(2020, 5, 1), 10.0, True),
            (3, dt.date(2021, 1, 1), 1.0, False),
            (4, dt.date(2021, 7, 1), 2.5, True),
            (5, None, -1.0, True),
            (None, dt.date(2021, 9, 1), 10.0, True),
            (6, dt.date(2021, 1, 1), 4.0, False),
        ],
    )


def test_a_stopped_refresh_leaves_the_balances_and_can_be_repeated(spark, tmp_path, monkeypatch):
    store = str(tmp_path)
    feed = spark.createDataFrame(_rows((1, 10.0, "2020-05-01"), (1, 5.0, "2021-05-01")), TX)
    extract = feed.withColumn("amount", F.col("amount") + 1)
    stored_balances.store_balances(feed, store)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(stored_balances, "publish", stop)
        stored_balances.refresh_balances(extract, store)
    assert stored_balances.read_balances(spark, store).first()["balance"] == 15.0
    stored_balances.refresh_balances(extract, store)
    assert stored_balances.read_balances(spark, store).first()["balance"] == 16.0


def test_nothing_is_published_in_a_new_store(spark, tmp_path):
    assert published.published(spark, str(tmp_path / "new")) is None
    with pytest.raises(ValueError, match="no balances"):
        stored_balances.read_balances(spark, str(tmp_path / "new"))
